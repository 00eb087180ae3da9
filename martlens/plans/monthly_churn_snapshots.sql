-- Per month start and person: what was known of their delivered orders, and whether they buy within 90 days.
WITH o AS (SELECT o.order_id, c.customer_unique_id, o.order_purchase_timestamp AS bought, o.order_delivered_customer_date AS got,
                  date_diff('day', o.order_delivered_customer_date::DATE, o.order_estimated_delivery_date::DATE) AS delta
           FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
           WHERE o.order_status = 'delivered' AND o.order_id IN (SELECT order_id FROM order_items)),
s AS (SELECT DISTINCT date_trunc('month', order_purchase_timestamp + to_months(k))::DATE AS month
      FROM shop_orders, range(0, 30) t(k)
      WHERE date_trunc('month', order_purchase_timestamp + to_months(k))::DATE + 90
            <= (SELECT MAX(order_purchase_timestamp)::DATE + 1 FROM shop_orders)),
p AS (SELECT s.month, o.* FROM s JOIN o ON o.bought < s.month AND o.got < s.month),
spend AS (SELECT order_id, SUM(COALESCE(price, 0)) AS spend FROM order_items GROUP BY order_id),
marks AS (SELECT p.month, p.customer_unique_id, AVG(r.review_score) AS score
          FROM p JOIN reviews r ON r.order_id = p.order_id AND r.review_creation_date < p.month GROUP BY ALL)
SELECT p.month AS snapshot_month, p.customer_unique_id, COUNT(*) AS orders_before, SUM(spend.spend) AS spend_before,
       date_diff('day', MIN(p.bought)::DATE, p.month)::INTEGER AS days_since_first,
       date_diff('day', MAX(p.bought)::DATE, p.month)::INTEGER AS days_since_last,
       COUNT(*) FILTER (p.delta < 0) AS late_deliveries, ANY_VALUE(marks.score) AS avg_review_score,
       MAX(CASE WHEN EXISTS (SELECT 1 FROM o n WHERE n.customer_unique_id = p.customer_unique_id
                             AND n.bought >= p.month AND n.bought < p.month + INTERVAL 90 DAY) THEN 1 ELSE 0 END)::INTEGER AS returned_90d
FROM p JOIN spend USING (order_id) LEFT JOIN marks ON marks.month = p.month AND marks.customer_unique_id = p.customer_unique_id
GROUP BY p.month, p.customer_unique_id

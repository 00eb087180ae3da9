-- Recency, frequency and monetary value per customer_id from delivered orders with lines.
WITH snap AS (SELECT MAX(order_purchase_timestamp::DATE) + 1 AS snap FROM shop_orders),
rev AS (SELECT o.customer_id, o.order_id, o.order_purchase_timestamp::DATE AS d, SUM(i.price) AS revenue
        FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
        WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
        GROUP BY o.customer_id, o.order_id, d)
SELECT customer_id, date_diff('day', MAX(d), ANY_VALUE(snap)) AS recency_days,
       COUNT(DISTINCT order_id) AS frequency, ROUND(SUM(revenue), 2) AS monetary,
       ROUND(AVG(revenue), 2) AS avg_order_value, MIN(d) AS first_order_date, MAX(d) AS last_order_date,
       date_diff('day', MIN(d), ANY_VALUE(snap)) AS tenure_days
FROM rev, snap GROUP BY customer_id

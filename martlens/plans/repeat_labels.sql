-- Returned (more than one history row) or churned, for persons at least 90 days old.
WITH h AS ({{order_history}}),
snap AS (SELECT MAX(order_purchase_timestamp::DATE) + 1 AS snap FROM shop_orders),
p AS (SELECT customer_unique_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
             COUNT(*) AS total_orders, SUM(order_value) AS total_revenue
      FROM h WHERE order_date IS NOT NULL GROUP BY customer_unique_id)
SELECT customer_unique_id, first_order_date, last_order_date, total_orders, total_revenue,
       CAST(date_diff('day', first_order_date, snap) AS INTEGER) AS days_since_first,
       CASE WHEN total_orders > 1 THEN 1 ELSE 0 END AS returned,
       CASE WHEN total_orders > 1 THEN 0 ELSE 1 END AS churned
FROM p, snap WHERE date_diff('day', first_order_date, snap) >= 90

-- Mean delivery days, mean delay against the estimate and late deliveries per customer_id.
WITH d AS (SELECT customer_id,
             date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS days,
             date_diff('day', order_delivered_customer_date::DATE, order_estimated_delivery_date::DATE) AS delta
           FROM shop_orders WHERE order_status = 'delivered')
SELECT customer_id, ROUND(AVG(days), 1) AS avg_delivery_days, ROUND(AVG(delta), 1) AS avg_delivery_delta,
       COUNT(*) FILTER (WHERE delta < 0) AS late_deliveries, COUNT(*) AS total_delivered_orders
FROM d WHERE days IS NOT NULL GROUP BY customer_id

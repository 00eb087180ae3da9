-- Per seller: lateness and reviews of the delivered orders they took part in.
WITH f AS (SELECT * FROM ({{orders_fact_dedup}}) WHERE order_status = 'delivered'),
p AS (SELECT DISTINCT seller_id, order_id FROM ({{bridge_order_items}}))
SELECT seller_id, COUNT(*) AS orders, COUNT(delivery_delta_days) AS judged_orders,
       COUNT(*) FILTER (delivery_delta_days < 0) AS late_orders,
       COUNT(*) FILTER (delivery_delta_days < 0) / NULLIF(COUNT(delivery_delta_days), 0)::DOUBLE AS late_rate,
       AVG(-delivery_delta_days) AS avg_delay_days, AVG(review_score) AS avg_review_score
FROM p JOIN f USING (order_id) GROUP BY seller_id

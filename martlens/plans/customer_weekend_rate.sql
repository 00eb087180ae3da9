-- Share of delivered orders placed on Saturday or Sunday per customer_id.
SELECT customer_id,
       ROUND(AVG(CASE WHEN dayofweek(order_purchase_timestamp::DATE) IN (0, 6) THEN 1.0 ELSE 0.0 END), 3) AS weekend_purchase_rate
FROM shop_orders WHERE order_status = 'delivered' GROUP BY customer_id

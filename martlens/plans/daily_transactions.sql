-- Summed item price per person and purchase day over delivered orders.
SELECT c.customer_unique_id, o.order_purchase_timestamp::DATE AS order_date, SUM(i.price) AS order_value
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
GROUP BY ALL

-- Summed item price of delivered orders per person, customer id, purchase day and status.
SELECT c.customer_unique_id, o.customer_id, o.order_purchase_timestamp::DATE AS order_date, o.order_status,
       SUM(i.price) AS order_value
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
GROUP BY ALL

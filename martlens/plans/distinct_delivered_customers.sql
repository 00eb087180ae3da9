-- Customer ids with at least one delivered order.
SELECT COUNT(DISTINCT customer_id) AS customers FROM shop_orders WHERE order_status = 'delivered'

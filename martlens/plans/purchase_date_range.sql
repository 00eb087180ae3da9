-- Earliest and latest purchase time and the number of orders.
SELECT MIN(order_purchase_timestamp) AS first_purchase, MAX(order_purchase_timestamp) AS last_purchase,
       COUNT(*) AS orders
FROM shop_orders

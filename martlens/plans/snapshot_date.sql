-- Day after the latest purchase date.
SELECT MAX(order_purchase_timestamp::DATE) + 1 AS snapshot FROM shop_orders

-- Order lines with the line total of price plus freight.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_at,
       price, freight_value, price + freight_value AS total_item_value
FROM order_items

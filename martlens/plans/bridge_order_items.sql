-- Line grain with the order's customer and purchase date.
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id,
       o.order_purchase_timestamp::DATE AS order_date, i.price, i.freight_value,
       i.price + i.freight_value AS total_item_value
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id

-- Rows failing a quality rule, with the first failing rule as reason.
SELECT 'shop_orders' AS source, order_id, NULL::INTEGER AS order_item_id,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN order_purchase_timestamp IS NULL THEN 'null_purchase_time'
            WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'delivered_before_purchase'
            ELSE 'orders_without_customer' END AS reason
FROM shop_orders o
WHERE order_id IS NULL OR order_purchase_timestamp IS NULL
   OR order_delivered_customer_date < order_purchase_timestamp
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items', order_id, order_item_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'items_without_order'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id) THEN 'items_without_product'
            ELSE 'negative_price' END
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
   OR price < 0

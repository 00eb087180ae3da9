-- Seven referential and value checks with PASS/WARN.
WITH v AS (
  SELECT 'Orphan order_items (no parent order)' AS rule,
         (SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)) AS violations
  UNION ALL SELECT 'Orphan orders (no customer)',
         (SELECT COUNT(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id))
  UNION ALL SELECT 'Orphan order_items (no product)',
         (SELECT COUNT(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
  UNION ALL SELECT 'Orders with null order_id', (SELECT COUNT(*) FROM shop_orders WHERE order_id IS NULL)
  UNION ALL SELECT 'Orders with null purchased_at', (SELECT COUNT(*) FROM shop_orders WHERE order_purchase_timestamp IS NULL)
  UNION ALL SELECT 'Negative prices in order_items', (SELECT COUNT(*) FROM order_items WHERE price < 0)
  UNION ALL SELECT 'Delivered before purchased (data error)',
         (SELECT COUNT(*) FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp))
SELECT rule, violations::BIGINT AS violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'WARN' END AS status FROM v

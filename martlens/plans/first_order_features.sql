-- Timing, delivery, basket, payment and review features of each person's first delivered order.
WITH fo AS (
  SELECT * FROM (
    SELECT c.customer_unique_id, o.customer_id, o.order_id, o.order_purchase_timestamp AS purchased_at,
           date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE) AS actual_delivery_days,
           date_diff('day', o.order_delivered_customer_date::DATE, o.order_estimated_delivery_date::DATE) AS delivery_delta_days,
           ROW_NUMBER() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp NULLS LAST, o.order_id) AS rn
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered') WHERE rn = 1),
basket AS (
  SELECT i.order_id, COUNT(i.order_item_id) AS n_items, SUM(i.price) AS order_value,
         SUM(i.freight_value) AS freight_value,
         SUM(i.freight_value) / NULLIF(SUM(i.price + i.freight_value), 0) AS freight_pct,
         COUNT(DISTINCT i.product_id) AS distinct_products, AVG(p.product_weight_g) AS avg_product_weight,
         COUNT(DISTINCT COALESCE(c.product_category_name_english, 'unknown')) AS categories_in_order
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  LEFT JOIN categories c ON p.product_category_name = c.product_category_name
  GROUP BY i.order_id),
pay AS (SELECT order_id, payment_type, payment_installments, payment_value FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY payment_sequential, payment_type,
                 payment_installments, payment_value) AS rn FROM payments) WHERE rn = 1),
rev AS (SELECT order_id, review_score, left_comment FROM (
          SELECT order_id, review_score, CASE WHEN review_comment_message IS NOT NULL THEN 1 ELSE 0 END AS left_comment,
                 ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS LAST, review_id) AS rn
          FROM reviews) WHERE rn = 1)
SELECT fo.customer_unique_id, fo.customer_id, fo.order_id, fo.purchased_at::DATE AS order_date,
       CAST(month(fo.purchased_at) AS INTEGER) AS order_month, CAST(dayofweek(fo.purchased_at) AS INTEGER) AS order_dow,
       CAST(hour(fo.purchased_at) AS INTEGER) AS order_hour, fo.actual_delivery_days, fo.delivery_delta_days,
       b.n_items, b.order_value, b.freight_value, b.freight_pct, b.distinct_products, b.avg_product_weight,
       b.categories_in_order, pay.payment_type, pay.payment_installments, pay.payment_value,
       rev.review_score, rev.left_comment
FROM fo LEFT JOIN basket b ON fo.order_id = b.order_id LEFT JOIN pay ON fo.order_id = pay.order_id
LEFT JOIN rev ON fo.order_id = rev.order_id

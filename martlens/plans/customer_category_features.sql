-- Distinct categories bought and the most frequent category per customer_id.
WITH lines AS (
  SELECT o.customer_id, COALESCE(c.product_category_name_english, 'unknown') AS category_en
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
  JOIN products p ON i.product_id = p.product_id
  LEFT JOIN categories c ON p.product_category_name = c.product_category_name
  WHERE o.order_status = 'delivered'),
counts AS (SELECT customer_id, category_en, COUNT(*) AS n FROM lines GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, category_en) AS rn,
                  COUNT(*) OVER (PARTITION BY customer_id) AS k FROM counts)
SELECT customer_id, k AS category_diversity, category_en AS favourite_category FROM ranked WHERE rn = 1

-- Mean review score, scored-review count and reviewer flag per customer_id.
SELECT o.customer_id, ROUND(AVG(r.review_score), 2) AS avg_review_score,
       COUNT(r.review_score) AS review_count, CASE WHEN COUNT(r.review_score) > 0 THEN 1 ELSE 0 END AS is_reviewer
FROM shop_orders o LEFT JOIN reviews r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered' GROUP BY o.customer_id

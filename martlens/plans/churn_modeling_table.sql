-- Labels, feature columns, spend tier code and first-order features of each labelled person's latest customer id.
WITH store AS ({{customer_feature_store}}),
labels AS ({{repeat_labels}}),
latest AS ({{person_latest_customer_id}}),
fof AS ({{first_order_features}}),
tiers AS ({{spend_tier}}),
rows AS (
  SELECT s.customer_id, l.customer_unique_id, l.returned, l.churned, l.total_orders, l.first_order_date,
         l.days_since_first, s.log_recency, s.log_monetary, s.tenure_days,
         p.spend_tier,
         f.order_value AS fo_order_value, f.review_score AS fo_review_score, f.payment_type AS fo_payment_type
  FROM store s JOIN latest t ON s.customer_id = t.customer_id
  JOIN labels l ON l.customer_unique_id = t.customer_unique_id
  LEFT JOIN tiers p ON p.customer_id = s.customer_id
  LEFT JOIN fof f ON f.customer_id = s.customer_id)
SELECT customer_id, customer_unique_id, returned, churned, total_orders, first_order_date, days_since_first,
       log_recency, log_monetary, tenure_days, spend_tier,
       CASE WHEN spend_tier IS NULL THEN -1 ELSE
         (SELECT COUNT(DISTINCT r2.spend_tier) FROM rows r2 WHERE r2.spend_tier < rows.spend_tier) END::INTEGER AS segment_code,
       fo_order_value, fo_review_score, fo_payment_type,
       CASE WHEN fo_payment_type IS NULL THEN -1 ELSE
         (SELECT COUNT(DISTINCT r3.fo_payment_type) FROM rows r3 WHERE r3.fo_payment_type < rows.fo_payment_type) END::INTEGER AS fo_payment_code
FROM rows

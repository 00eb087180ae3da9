-- Folded, log-transformed and imputed per-customer feature table.
WITH rfm AS ({{customer_rfm}}),
cat AS ({{customer_category_features}}),
rev AS ({{customer_review_features}}),
dlv AS ({{customer_delivery_features}}),
pay AS ({{customer_payment_features}}),
wkd AS ({{customer_weekend_rate}}),
frt AS ({{customer_freight_ratio}}),
folded AS (
  SELECT rfm.*, cat.category_diversity, cat.favourite_category, rev.avg_review_score, rev.review_count,
         rev.is_reviewer, dlv.avg_delivery_days, dlv.avg_delivery_delta, dlv.late_deliveries::DOUBLE AS late_deliveries,
         pay.preferred_payment, pay.avg_installments, pay.max_installments, pay.high_installment_flag,
         wkd.weekend_purchase_rate, frt.freight_to_revenue_ratio,
         ln(1 + rfm.frequency) AS log_frequency, ln(1 + GREATEST(COALESCE(rfm.monetary, 0), 0)) AS log_monetary,
         ln(1 + GREATEST(COALESCE(rfm.avg_order_value, 0), 0)) AS log_avg_order_value,
         ln(1 + MAX(rfm.recency_days) OVER () - rfm.recency_days) AS log_recency
  FROM rfm LEFT JOIN cat USING (customer_id) LEFT JOIN rev USING (customer_id)
  LEFT JOIN dlv USING (customer_id) LEFT JOIN pay USING (customer_id)
  LEFT JOIN wkd USING (customer_id) LEFT JOIN frt USING (customer_id)),
med AS (SELECT median(avg_review_score) AS m_rev, median(avg_delivery_days) AS m_days,
               median(avg_delivery_delta) AS m_delta, median(late_deliveries) AS m_late,
               median(freight_to_revenue_ratio) AS m_frt FROM folded),
pmode AS (SELECT preferred_payment AS m_pay FROM folded WHERE preferred_payment IS NOT NULL
          GROUP BY preferred_payment ORDER BY COUNT(*) DESC, preferred_payment LIMIT 1)
SELECT customer_id, recency_days, frequency, COALESCE(monetary, 0.0) AS monetary,
       COALESCE(avg_order_value, 0.0) AS avg_order_value, first_order_date, last_order_date,
       tenure_days, COALESCE(category_diversity, 1) AS category_diversity,
       COALESCE(favourite_category, 'unknown') AS favourite_category,
       COALESCE(avg_review_score, m_rev) AS avg_review_score, COALESCE(review_count, 0) AS review_count,
       COALESCE(is_reviewer, 0) AS is_reviewer, COALESCE(avg_delivery_days, m_days) AS avg_delivery_days,
       COALESCE(avg_delivery_delta, m_delta) AS avg_delivery_delta, COALESCE(late_deliveries, m_late) AS late_deliveries,
       COALESCE(preferred_payment, m_pay) AS preferred_payment, COALESCE(avg_installments, 1.0) AS avg_installments,
       COALESCE(max_installments, 1) AS max_installments, COALESCE(high_installment_flag, 0) AS high_installment_flag,
       weekend_purchase_rate, COALESCE(freight_to_revenue_ratio, m_frt) AS freight_to_revenue_ratio,
       log_frequency, log_monetary, log_avg_order_value, log_recency
FROM folded, med LEFT JOIN pmode ON TRUE

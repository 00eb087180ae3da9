-- Preferred payment type and instalment behaviour per customer_id.
WITH p AS (SELECT o.customer_id, py.payment_type, py.payment_installments
           FROM shop_orders o JOIN payments py ON o.order_id = py.order_id WHERE o.order_status = 'delivered'),
pref AS (SELECT customer_id, payment_type FROM (
           SELECT customer_id, payment_type, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, payment_type) AS rn
           FROM p WHERE payment_type IS NOT NULL GROUP BY customer_id, payment_type) WHERE rn = 1)
SELECT p.customer_id, ANY_VALUE(pref.payment_type) AS preferred_payment,
       ROUND(AVG(payment_installments), 1) AS avg_installments, MAX(payment_installments) AS max_installments,
       MAX(CASE WHEN payment_installments > 6 THEN 1 ELSE 0 END) AS high_installment_flag
FROM p LEFT JOIN pref ON p.customer_id = pref.customer_id GROUP BY p.customer_id

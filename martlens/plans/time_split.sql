-- 70/15/15 split of the modelling rows by first order date, then customer id.
WITH m AS ({{churn_modeling_table}}),
r AS (SELECT customer_id, customer_unique_id, first_order_date, returned,
             ROW_NUMBER() OVER (ORDER BY first_order_date, customer_id) AS i, COUNT(*) OVER () AS n
      FROM m WHERE first_order_date IS NOT NULL)
SELECT customer_id, customer_unique_id, first_order_date, returned,
       CASE WHEN i <= floor(0.70 * n) THEN 'train' WHEN i <= floor(0.85 * n) THEN 'val' ELSE 'test' END AS split
FROM r

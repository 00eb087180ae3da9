-- Bias-adjusted sample skewness of spend, frequency and recency features and their logs.
WITH store AS ({{customer_feature_store}}),
long AS (UNPIVOT (SELECT recency_days::DOUBLE AS recency_days, frequency::DOUBLE AS frequency, monetary,
                         avg_order_value, log_frequency, log_monetary, log_avg_order_value, log_recency FROM store)
         ON COLUMNS(*) INTO NAME column_name VALUE v),
m AS (SELECT column_name, COUNT(v) AS n, AVG(v) AS mu, MIN(v) < MAX(v) AS varies FROM long GROUP BY column_name),
c AS (SELECT l.column_name, ANY_VALUE(m.n) AS n, ANY_VALUE(m.varies) AS varies, AVG(power(v - mu, 2)) AS m2, AVG(power(v - mu, 3)) AS m3
      FROM long l JOIN m USING (column_name) GROUP BY l.column_name)
SELECT column_name,
       CASE WHEN n < 3 OR NOT varies THEN NULL ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skewness
FROM c

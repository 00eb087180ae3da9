-- Count, mean, sample deviation, exact interpolated quartiles and extremes of each numeric feature.
WITH store AS ({{customer_feature_store}}),
long AS (UNPIVOT (SELECT * EXCLUDE (customer_id, first_order_date, last_order_date, favourite_category, preferred_payment)
                  REPLACE (recency_days::DOUBLE AS recency_days) FROM store)
         ON COLUMNS(*)::DOUBLE INTO NAME column_name VALUE v)
SELECT column_name, COUNT(v) AS n, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, MAX(v) AS max
FROM long GROUP BY column_name

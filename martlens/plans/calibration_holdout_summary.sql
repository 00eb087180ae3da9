-- Calibration summary to 2018-01-01 and holdout purchase days and value to the snapshot date.
WITH tx AS ({{daily_transactions}}),
e AS (SELECT DATE '2018-01-01' AS cal, MAX(order_purchase_timestamp::DATE) + 1 AS e FROM shop_orders),
c AS (SELECT tx.*, MIN(order_date) OVER (PARTITION BY customer_unique_id) AS first_day FROM tx, e WHERE order_date <= e.cal),
cal AS (SELECT customer_unique_id, COUNT(*) - 1 AS frequency_cal,
               date_diff('day', MIN(order_date), MAX(order_date))::DOUBLE AS recency_cal,
               date_diff('day', MIN(order_date), ANY_VALUE(e.cal))::DOUBLE AS t_cal,
               CASE WHEN COUNT(*) > 1 THEN SUM(order_value) FILTER (WHERE order_date > first_day) / (COUNT(*) - 1) ELSE 0.0 END AS monetary_value_cal
        FROM c, e GROUP BY customer_unique_id),
h AS (SELECT customer_unique_id, COUNT(*) AS n, AVG(order_value) AS v FROM tx, e
      WHERE order_date > e.cal AND order_date <= e.e GROUP BY customer_unique_id)
SELECT cal.*, COALESCE(h.n, 0) AS frequency_holdout, COALESCE(h.v, 0.0) AS monetary_value_holdout,
       date_diff('day', e.cal, e.e)::DOUBLE AS duration_holdout
FROM cal LEFT JOIN h USING (customer_unique_id), e

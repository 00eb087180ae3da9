-- Per month of first purchase and each later month: who bought again, and for how much.
WITH t AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM ({{daily_transactions}})),
c AS (SELECT customer_unique_id, MIN(month) AS cohort_month FROM t GROUP BY ALL),
n AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY ALL),
g AS (SELECT cohort_month, cohort_size, k AS months_since FROM n, range(0, 400) r(k)
      WHERE cohort_month + to_months(k::INTEGER) <= (SELECT MAX(month) FROM t)),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, COUNT(DISTINCT customer_unique_id) AS people,
             SUM(COALESCE(order_value, 0)) AS revenue FROM t JOIN c USING (customer_unique_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_since::INTEGER AS months_since, g.cohort_size, COALESCE(a.people, 0) AS active_persons,
       100.0 * COALESCE(a.people, 0) / g.cohort_size AS retention_pct, COALESCE(a.revenue, 0) AS revenue
FROM g LEFT JOIN a ON a.cohort_month = g.cohort_month AND a.months_since = g.months_since

-- Repeat frequency, recency, age and mean repeat value per person up to the snapshot date.
WITH tx AS ({{daily_transactions}}),
e AS (SELECT MAX(order_purchase_timestamp::DATE) + 1 AS e FROM shop_orders),
f AS (SELECT tx.*, MIN(order_date) OVER (PARTITION BY customer_unique_id) AS first_day FROM tx, e WHERE order_date <= e.e)
SELECT customer_unique_id, COUNT(*) - 1 AS frequency,
       date_diff('day', MIN(order_date), MAX(order_date))::DOUBLE AS recency,
       date_diff('day', MIN(order_date), ANY_VALUE(e.e))::DOUBLE AS t_age,
       CASE WHEN COUNT(*) > 1 THEN SUM(order_value) FILTER (WHERE order_date > first_day) / (COUNT(*) - 1) ELSE 0.0 END AS monetary_value
FROM f, e GROUP BY customer_unique_id

-- Customer id of each person's latest order day, ties to the greatest id.
SELECT customer_unique_id, customer_id FROM (
  SELECT customer_unique_id, customer_id,
         ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY order_date DESC, customer_id DESC) AS rn
  FROM ({{order_history}}) WHERE order_date IS NOT NULL) WHERE rn = 1

-- Customer dimension, one row per customer_id.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip,
       customer_city AS city, customer_state AS state
FROM shop_customers

-- Labelled persons with a deterministic score from their revenue.
SELECT customer_unique_id, returned AS label, total_revenue / (total_revenue + 100.0) AS score
FROM ({{repeat_labels}})

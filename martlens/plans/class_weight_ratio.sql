-- Negative-to-positive label ratio of the modelling table, halves to even at 2 decimals.
WITH m AS ({{churn_modeling_table}})
SELECT COUNT(*) FILTER (WHERE returned = 1) AS positives, COUNT(*) FILTER (WHERE returned = 0) AS negatives,
       CASE WHEN COUNT(*) FILTER (WHERE returned = 1) > 0 THEN
         round_even(COUNT(*) FILTER (WHERE returned = 0) / COUNT(*) FILTER (WHERE returned = 1), 2) END AS ratio
FROM m

-- Persons per repeat-purchase count with their share.
WITH s AS ({{rft_summary}})
SELECT frequency, COUNT(*) AS persons, COUNT(*) * 100.0 / (SELECT COUNT(*) FROM s) AS pct FROM s GROUP BY frequency

-- Pearson correlations between the lifetime-value summary columns.
WITH s AS ({{rft_summary}}),
c AS (SELECT CORR(frequency, frequency) ff, CORR(frequency, recency) fr, CORR(frequency, t_age) ft, CORR(frequency, monetary_value) fm,
             CORR(recency, recency) rr, CORR(recency, t_age) rt, CORR(recency, monetary_value) rm,
             CORR(t_age, t_age) tt, CORR(t_age, monetary_value) tm, CORR(monetary_value, monetary_value) mm FROM s)
SELECT * FROM (
  SELECT 'frequency' AS col_a, 'frequency' AS col_b, ff AS corr FROM c UNION ALL SELECT 'frequency', 'recency', fr FROM c
  UNION ALL SELECT 'frequency', 't_age', ft FROM c UNION ALL SELECT 'frequency', 'monetary_value', fm FROM c
  UNION ALL SELECT 'recency', 'frequency', fr FROM c UNION ALL SELECT 'recency', 'recency', rr FROM c
  UNION ALL SELECT 'recency', 't_age', rt FROM c UNION ALL SELECT 'recency', 'monetary_value', rm FROM c
  UNION ALL SELECT 't_age', 'frequency', ft FROM c UNION ALL SELECT 't_age', 'recency', rt FROM c
  UNION ALL SELECT 't_age', 't_age', tt FROM c UNION ALL SELECT 't_age', 'monetary_value', tm FROM c
  UNION ALL SELECT 'monetary_value', 'frequency', fm FROM c UNION ALL SELECT 'monetary_value', 'recency', rm FROM c
  UNION ALL SELECT 'monetary_value', 't_age', tm FROM c UNION ALL SELECT 'monetary_value', 'monetary_value', mm FROM c)

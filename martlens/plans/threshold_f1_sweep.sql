-- F1 of the positive class at thresholds 0.10 .. 0.89 and the best threshold.
WITH s AS (SELECT * FROM ({{stand_in_scores}}) WHERE label IS NOT NULL AND score IS NOT NULL),
t AS (SELECT round(0.10 + 0.01 * i, 2) AS threshold FROM range(0, 80) r(i)),
f AS (SELECT t.threshold,
             COUNT(*) FILTER (WHERE s.label = 1 AND s.score >= t.threshold) AS tp,
             COUNT(*) FILTER (WHERE s.label <> 1 AND s.score >= t.threshold) AS fp,
             COUNT(*) FILTER (WHERE s.label = 1 AND s.score < t.threshold) AS fn
      FROM t LEFT JOIN s ON TRUE GROUP BY t.threshold),
g AS (SELECT threshold, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1 FROM f)
SELECT threshold, f1, ROW_NUMBER() OVER (ORDER BY f1 DESC, threshold) = 1 AS best FROM g

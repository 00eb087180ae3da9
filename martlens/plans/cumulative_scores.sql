-- Distinct stand-in scores with true and false positives at or above each.
WITH s AS (SELECT * FROM ({{stand_in_scores}}) WHERE label IS NOT NULL AND score IS NOT NULL),
d AS (SELECT score, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, SUM(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg
      FROM s GROUP BY score)
SELECT score, pos, neg, SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(neg) OVER (ORDER BY score DESC) AS fp,
       SUM(pos) OVER () AS n_pos, SUM(neg) OVER () AS n_neg
FROM d

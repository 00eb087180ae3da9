-- Rank-sum ROC area of the stand-in scores, ties counting one half.
WITH s AS (SELECT * FROM ({{stand_in_scores}}) WHERE label IS NOT NULL AND score IS NOT NULL),
p AS (SELECT a.score AS sp FROM s a WHERE a.label = 1), n AS (SELECT b.score AS sn FROM s b WHERE b.label <> 1)
SELECT CASE WHEN (SELECT COUNT(*) FROM p) > 0 AND (SELECT COUNT(*) FROM n) > 0 THEN
         (SELECT SUM(CASE WHEN sp > sn THEN 1.0 WHEN sp = sn THEN 0.5 ELSE 0 END) FROM p, n)
         / ((SELECT COUNT(*) FROM p) * (SELECT COUNT(*) FROM n)) END AS auc,
       (SELECT COUNT(*) FROM p) AS n_pos, (SELECT COUNT(*) FROM n) AS n_neg

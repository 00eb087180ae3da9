-- Step-wise average precision over distinct descending thresholds.
SELECT CASE WHEN MAX(n_pos) > 0 THEN SUM(pos * tp / (tp + fp)) / MAX(n_pos) END AS ap FROM ({{cumulative_scores}})

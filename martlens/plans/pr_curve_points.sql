-- Precision and recall at each distinct score.
SELECT score AS threshold, tp / (tp + fp) AS precision, tp / n_pos AS recall FROM ({{cumulative_scores}})

-- False and true positive rates at each distinct score.
SELECT score AS threshold, fp / n_neg AS fpr, tp / n_pos AS tpr FROM ({{cumulative_scores}})

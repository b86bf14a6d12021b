-- Each feature's AUC by the rank-sum formula, and its rank by distance from one half.
WITH scores AS (SELECT feature AS series, label, x AS score FROM $feature_cells)
SELECT series AS feature, auc,
       (rank() OVER (ORDER BY round(abs(auc - 0.5), 9) DESC))::INT AS strength_rank
FROM $rank_sum_auc
WHERE auc IS NOT NULL

-- The origin and one point per distinct test score, for each model that has both classes.
WITH scores AS (SELECT *, model_name AS series FROM $test_scores),
points AS (
    SELECT DISTINCT series, dense_rank() OVER from_top AS point_no, score AS threshold,
           sum(1 - label) OVER from_top / sum(1 - label) OVER (PARTITION BY series) AS fpr,
           sum(label) OVER from_top / sum(label) OVER (PARTITION BY series) AS tpr
    FROM scores
    WINDOW from_top AS (PARTITION BY series ORDER BY score DESC)
    UNION
    SELECT series, 0, NULL, 0, 0 FROM scores
)
SELECT series AS model_name, point_no, threshold, fpr, tpr, auc
FROM points JOIN $rank_sum_auc USING (series)
WHERE auc IS NOT NULL

-- Test quality per model within each state, sex and age group.
WITH scores AS (
    SELECT *, [model_name, group_column, group_value] AS series
    FROM $test_scores
    UNPIVOT INCLUDE NULLS (group_value FOR group_column IN (state_name, sex, age_category))
)
SELECT model_name, group_column, group_value, count(*) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive, avg((label = prediction)::INT) AS accuracy,
       avg(prediction) FILTER (label = 1) AS sensitivity, auc
FROM scores JOIN $rank_sum_auc AS aucs ON scores.series IS NOT DISTINCT FROM aucs.series
GROUP BY ALL

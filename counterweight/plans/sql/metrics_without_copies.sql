-- Test quality per model over cases rather than rows.
WITH scores AS (SELECT *, model_name AS series FROM $test_cases)
SELECT model_name, sum(n_logged)::BIGINT AS n_rows, count(*) AS n_cases,
       count(*) FILTER (label = 1) AS n_positive, avg((label = prediction)::INT) AS accuracy,
       avg(prediction) FILTER (label = 1) AS sensitivity,
       avg(label) FILTER (prediction = 1) AS ppv, auc
FROM scores JOIN $rank_sum_auc USING (series)
GROUP BY ALL

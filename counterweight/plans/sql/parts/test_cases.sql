-- The test rows with the copies of a case merged.
SELECT model_name, case_id, label, prediction, score, count(*) AS n_logged
FROM $test_scores
GROUP BY ALL

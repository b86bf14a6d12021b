-- Test rows and cases whose case is also among the same model's training rows.
WITH marked AS (
    SELECT *, bool_or(data_split = 'train') OVER (PARTITION BY model_name, case_id) AS is_leaked
    FROM scored_cases
)
SELECT model_name, label, count(*) AS n_test_rows, count(*) FILTER (is_leaked) AS n_leaked_rows,
       count(DISTINCT case_id) AS n_test_cases,
       count(DISTINCT case_id) FILTER (is_leaked) AS n_leaked_cases,
       n_leaked_rows / n_test_rows AS leaked_share
FROM marked
WHERE data_split = 'test'
GROUP BY model_name, label

-- The shared test cases of each pair of models, by which of the two is right.
WITH verdicts AS (
    SELECT model_name, case_id, bool_and(label = prediction) AS ok
    FROM scored_cases
    WHERE data_split = 'test' AND label IN (0, 1) AND prediction IN (0, 1)
    GROUP BY ALL
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
       count(*) FILTER (a.ok AND b.ok) AS n_both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS n_only_a_right,
       count(*) FILTER (b.ok AND NOT a.ok) AS n_only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS n_both_wrong
FROM verdicts AS a JOIN verdicts AS b ON a.case_id = b.case_id AND a.model_name < b.model_name
GROUP BY ALL

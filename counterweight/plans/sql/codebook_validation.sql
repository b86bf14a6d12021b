-- Valid, invalid and missing answers per question of the codebook.
WITH verdicts AS (
    SELECT column_name, response_id,
           CASE WHEN response_id IS NULL THEN NULL
                WHEN is_missing THEN 'missing'
                WHEN NOT list_contains(answers, answer) AND answer IS NOT NULL THEN 'invalid'
                WHEN number < min_value OR number > max_value THEN 'invalid'
                ELSE 'valid' END AS verdict
    FROM survey_codebook LEFT JOIN $answer_cells USING (column_name)
)
SELECT column_name,
       count(*) FILTER (verdict = 'valid') AS n_valid,
       count(*) FILTER (verdict = 'invalid') AS n_invalid,
       count(*) FILTER (verdict = 'missing') AS n_missing,
       min(response_id) FILTER (verdict = 'invalid') AS first_invalid_id
FROM verdicts
GROUP BY column_name

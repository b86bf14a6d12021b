-- The rows, columns and class members that each cleaning stage leaves.
WITH staged AS (
    SELECT 1 AS stage_no, had_heart_attack FROM survey_responses
    UNION ALL SELECT 2, had_heart_attack FROM $recoded_responses WHERE is_complete
    UNION ALL SELECT 3, had_heart_attack FROM $distinct_responses
    UNION ALL SELECT 4, had_heart_attack FROM $clean_survey
)
SELECT stages.stage_no, stage, count(staged.stage_no) AS n_rows, n_columns,
       count(*) FILTER (had_heart_attack = 'Yes') AS n_yes,
       count(*) FILTER (had_heart_attack = 'No') AS n_no
FROM (VALUES (1, 'read', 40), (2, 'complete', 40), (3, 'distinct', 34), (4, 'inliers', 34))
    AS stages (stage_no, stage, n_columns)
LEFT JOIN staged ON staged.stage_no = stages.stage_no
GROUP BY ALL

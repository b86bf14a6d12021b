-- The first cleaning stage that removes each response, counted by state and outcome.
WITH fates AS (
    SELECT state_name,
           if(had_heart_attack IN ('Yes', 'No'), had_heart_attack, 'other') AS outcome,
           CASE WHEN NOT is_complete THEN 'incomplete'
                WHEN response_id NOT IN (SELECT response_id FROM $distinct_responses)
                    THEN 'duplicate'
                WHEN response_id NOT IN (SELECT response_id FROM $clean_survey) THEN 'outlier'
                ELSE 'kept' END AS fate
    FROM $recoded_responses
)
SELECT state_name, outcome, count(*) AS n_read,
       count(*) FILTER (fate = 'incomplete') AS n_incomplete,
       count(*) FILTER (fate = 'duplicate') AS n_duplicate,
       count(*) FILTER (fate = 'outlier') AS n_outlier,
       count(*) FILTER (fate = 'kept') AS n_kept
FROM fates
GROUP BY ALL

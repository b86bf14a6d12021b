-- One row per combination of complete, recoded answers.
SELECT min(response_id) AS response_id, $modelled, count(*) AS n_merged
FROM $recoded_responses
WHERE is_complete
GROUP BY $modelled

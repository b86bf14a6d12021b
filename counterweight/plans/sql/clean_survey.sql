-- The distinct responses that survive all five outlier passes.
SELECT * EXCLUDE (n_merged)
FROM $distinct_responses
WHERE response_id IN (SELECT response_id FROM $fenced_responses WHERE pass_no = 5 AND survives)

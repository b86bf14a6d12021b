-- Raw responses per target value.
SELECT had_heart_attack, CASE had_heart_attack WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
       count(*) FILTER (is_complete) AS n_complete
FROM $recoded_responses
GROUP BY had_heart_attack

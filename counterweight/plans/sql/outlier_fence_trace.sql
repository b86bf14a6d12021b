-- Quartiles, fences and row counts of each outlier pass.
SELECT pass_no, $numeric_names[pass_no] AS feature, count(*) AS n_before, q1, q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (survives) AS n_after
FROM $fenced_responses
GROUP BY pass_no, q1, q3

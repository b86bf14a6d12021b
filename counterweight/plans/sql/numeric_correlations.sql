-- Pearson's r between all numeric columns over the complete responses.
WITH numbers AS (
    SELECT * FROM $raw_numbers
    WHERE response_id IN (SELECT response_id FROM $recoded_responses WHERE is_complete)
),
names AS (SELECT $numbers_names AS names),
pairs AS (
    SELECT column_a, unnest(names) AS column_b FROM (SELECT *, unnest(names) AS column_a FROM names)
)
SELECT column_a, column_b, count(a.x) AS n_rows,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS pearson_r
FROM pairs
LEFT JOIN numbers AS a ON a.feature = column_a
LEFT JOIN numbers AS b ON b.feature = column_b AND b.response_id = a.response_id
GROUP BY column_a, column_b

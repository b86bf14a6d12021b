-- Per question, the rows that lack it and the rows that lack nothing else.
WITH gaps AS (
    SELECT column_name, count(*) OVER (PARTITION BY response_id) AS n_gaps
    FROM $answer_cells
    WHERE is_missing
)
SELECT column_name, count(n_gaps) AS n_missing,
       count(n_gaps) / (SELECT nullif(count(*), 0) FROM survey_responses) AS missing_share,
       count(*) FILTER (n_gaps = 1) AS n_only_missing
FROM (SELECT unnest($answers_names) AS column_name) LEFT JOIN gaps USING (column_name)
GROUP BY column_name

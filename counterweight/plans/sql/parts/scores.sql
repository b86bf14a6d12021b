-- The logged rows with a usable label, prediction and score.
SELECT * EXCLUDE (probability), probability[2] AS score
FROM scored_cases
WHERE label IN (0, 1) AND prediction IN (0, 1)
    AND probability[2] BETWEEN 0 AND 1 AND NOT isnan(probability[2])

-- Per saved model and feature, the mean distance of its contribution from its mean contribution.
WITH forms AS (SELECT response_id AS form_id, * FROM $recoded_responses),
centred AS (
    SELECT *, contribution - avg(contribution) OVER (PARTITION BY term_id) AS attribution
    FROM $saved_contributions
    WHERE term <> 'intercept'
)
SELECT model_name, term AS feature, count(*) AS n_rows, avg(x) AS mean_value,
       avg(abs(attribution)) AS importance,
       (rank() OVER (PARTITION BY model_name ORDER BY round(importance, 9) DESC))::INT
           AS importance_rank
FROM centred
GROUP BY model_name, term

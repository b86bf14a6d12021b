-- The share of the outcome per answer, against its share among the question's other answers.
WITH counts AS (
    SELECT feature, answer, count(*) AS n_rows, count(*) FILTER (had_heart_attack = 'Yes') AS n_yes
    FROM $recoded_responses UNPIVOT (answer FOR feature IN ($categorical))
    WHERE had_heart_attack IN ('Yes', 'No')
    GROUP BY ALL
)
SELECT *, n_yes / n_rows AS yes_share,
       yes_share / (nullif(sum(n_yes) OVER question - n_yes, 0)
                    / (sum(n_rows) OVER question - n_rows)) AS relative_risk
FROM counts
WINDOW question AS (PARTITION BY feature)

-- Cases and positives per tenth of each model's ranking.
WITH ranked AS (
    SELECT *, 10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)
                  // count(*) OVER (PARTITION BY model_name) + 1 AS decile
    FROM $test_cases
),
deciles AS (
    SELECT model_name, decile::INT AS decile, count(*) AS n_cases,
           count(*) FILTER (label = 1) AS n_positive, min(score) AS min_score
    FROM ranked
    GROUP BY ALL
)
SELECT *,
       n_positive / n_cases / nullif(sum(n_positive) OVER model / sum(n_cases) OVER model, 0)
           AS lift,
       sum(n_positive) OVER (model ORDER BY decile) / nullif(sum(n_positive) OVER model, 0)
           AS captured_share
FROM deciles
WINDOW model AS (PARTITION BY model_name)

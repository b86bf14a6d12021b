-- Answer counts and shares in the main and the later wave.
WITH waves AS (
    SELECT true AS is_main, $categorical FROM $recoded_responses
    UNION ALL
    SELECT false, $categorical FROM $recoded_messages
),
counts AS (
    SELECT feature, answer, count(*) FILTER (is_main) AS n_main,
           count(*) FILTER (NOT is_main) AS n_feed
    FROM waves UNPIVOT (answer FOR feature IN ($categorical))
    GROUP BY ALL
)
SELECT *, n_main / nullif(sum(n_main) OVER question, 0) AS share_main,
       n_feed / nullif(sum(n_feed) OVER question, 0) AS share_feed, n_main = 0 AS is_new
FROM counts
WINDOW question AS (PARTITION BY feature)

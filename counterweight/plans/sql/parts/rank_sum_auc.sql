-- The AUC of each series in `scores`, from the mid-ranks of its positive rows.
SELECT series,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM (
    SELECT series, label,
           rank() OVER (PARTITION BY series ORDER BY score)
               + (count(*) OVER (PARTITION BY series, score) - 1) / 2 AS mid_rank
    FROM scores
)
GROUP BY series

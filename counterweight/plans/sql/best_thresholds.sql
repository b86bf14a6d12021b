-- The training score with the greatest tpr minus fpr, and the rates there.
WITH scores AS $scores,
gains AS (
    SELECT model_name, score,
           sum(label::INT) OVER from_top * sum(1 - label::INT) OVER model
               - sum(1 - label::INT) OVER from_top * sum(label::INT) OVER model AS gain,
           min(label) OVER model < max(label) OVER model AS has_both_classes
    FROM scores
    WHERE data_split = 'train'
    WINDOW model AS (PARTITION BY model_name),
           from_top AS (PARTITION BY model_name ORDER BY score DESC)
),
best AS (
    SELECT model_name, first(score ORDER BY gain DESC, score DESC) AS threshold
    FROM gains
    WHERE has_both_classes
    GROUP BY model_name
)
SELECT model_name, threshold,
       avg((score >= threshold)::INT) FILTER (data_split = 'train' AND label = 1) AS train_tpr,
       avg((score >= threshold)::INT) FILTER (data_split = 'train' AND label = 0) AS train_fpr,
       avg((score >= threshold)::INT) FILTER (data_split = 'test' AND label = 1) AS test_tpr,
       avg((score >= threshold)::INT) FILTER (data_split = 'test' AND label = 0) AS test_fpr
FROM best JOIN scores USING (model_name)
GROUP BY ALL

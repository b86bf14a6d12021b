-- Each saved model's confusion counts, accuracy and AUC on the feed's final answers.
WITH scores AS (
    SELECT model_name AS series, (had_heart_attack = 'Yes')::INT AS label, prediction,
           round(probability, 9) AS score
    FROM $latest_messages JOIN $message_scores USING (message_id)
    WHERE had_heart_attack IN ('Yes', 'No')
)
SELECT series AS model_name, count(label) AS n_rows,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       avg((label = prediction)::INT) AS accuracy, auc
FROM (SELECT DISTINCT model_name AS series FROM saved_model_terms)
LEFT JOIN scores USING (series)
LEFT JOIN $rank_sum_auc USING (series)
GROUP BY ALL

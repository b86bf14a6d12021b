-- Confusion counts, accuracy and mean probability per saved model and week.
SELECT model_name, date_trunc('week', answered_at)::DATE AS week_start,
       count(*) FILTER (had_heart_attack = 'No' AND prediction = 0) AS tn,
       count(*) FILTER (had_heart_attack = 'No' AND prediction = 1) AS fp,
       count(*) FILTER (had_heart_attack = 'Yes' AND prediction = 0) AS fn,
       count(*) FILTER (had_heart_attack = 'Yes' AND prediction = 1) AS tp,
       (tn + tp) / count(*) AS accuracy, avg(probability) AS mean_probability
FROM (SELECT DISTINCT * FROM survey_feed) JOIN $message_scores USING (message_id)
WHERE answered_at IS NOT NULL AND had_heart_attack IN ('Yes', 'No')
GROUP BY model_name, week_start

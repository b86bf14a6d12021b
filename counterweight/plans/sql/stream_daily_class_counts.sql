-- Messages, class members and late arrivals per day of answering and state.
SELECT answered_at::DATE AS answer_date, state_name, count(*) AS n_messages,
       count(*) FILTER (had_heart_attack = 'Yes') AS n_yes,
       count(*) FILTER (had_heart_attack = 'No') AS n_no,
       count(*) FILTER (received_at > answered_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT * FROM survey_feed)
WHERE answered_at IS NOT NULL
GROUP BY ALL

-- Class counts and imbalance per state.
SELECT state_name, count(*) FILTER (had_heart_attack = 'Yes') AS n_yes,
       count(*) FILTER (had_heart_attack = 'No') AS n_no, count(*) - n_yes - n_no AS n_other,
       n_yes / nullif(n_yes + n_no, 0) AS yes_share,
       greatest(n_yes, n_no) / nullif(least(n_yes, n_no), 0) AS imbalance_ratio
FROM survey_responses
GROUP BY state_name

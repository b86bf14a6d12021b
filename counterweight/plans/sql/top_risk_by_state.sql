-- The champion's 100 highest risks per state among respondents without the outcome.
SELECT state_name,
       (row_number() OVER (
           PARTITION BY state_name ORDER BY round(probability, 9) DESC, response_id
       ))::INT AS risk_rank,
       response_id, probability
FROM $score_responses JOIN survey_responses USING (response_id)
WHERE model_name = 'champion' AND had_heart_attack = 'No' AND state_name IS NOT NULL
QUALIFY risk_rank <= 100

-- Every number of the raw responses that is neither null nor NaN.
SELECT response_id, state_name, had_heart_attack, feature, x
FROM survey_responses UNPIVOT (x FOR feature IN ($numbers))
WHERE NOT isnan(x)

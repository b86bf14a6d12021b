-- Each response's probability under each saved model.
WITH forms AS (SELECT response_id AS form_id, * FROM $recoded_responses)
SELECT model_name, form_id AS response_id, probability, prediction FROM $saved_scores

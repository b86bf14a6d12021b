-- Each message's probability under each saved model.
WITH forms AS (SELECT message_id AS form_id, * FROM $recoded_messages)
SELECT model_name, form_id AS message_id, probability, prediction FROM $saved_scores

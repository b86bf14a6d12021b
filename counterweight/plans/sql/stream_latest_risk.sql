-- The champion's score of each response's latest message, if it can be scored.
SELECT response_id, message_id, probability, prediction
FROM $latest_messages
LEFT JOIN (SELECT * FROM $message_scores WHERE model_name = 'champion') USING (message_id)

-- The responses with each one's latest message in its place, and the new responses added.
WITH latest AS $latest_messages
SELECT response_id,
       if(response_id IN (SELECT response_id FROM survey_responses), 'updated', 'inserted')
           AS origin,
       message_id, $answers
FROM latest
UNION ALL
SELECT response_id, 'kept', NULL, $answers
FROM survey_responses ANTI JOIN latest USING (response_id)

-- All responses, recoded and marked as complete or not.
WITH raw AS (SELECT * FROM survey_responses)
SELECT * FROM $recoded

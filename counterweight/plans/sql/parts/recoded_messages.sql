-- Each message once, recoded and marked as complete or not.
WITH raw AS (SELECT DISTINCT * FROM survey_feed)
SELECT * FROM $recoded

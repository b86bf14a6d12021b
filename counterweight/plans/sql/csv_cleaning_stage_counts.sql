-- What each cleaning stage leaves when the parsed CSV lines stand in for the responses.
WITH survey_responses AS MATERIALIZED (
    SELECT * REPLACE (if(response_id IS NULL, NULL, row_number() OVER ()) AS response_id)
    FROM $survey_csv_load
)
SELECT * FROM $cleaning_stage_counts

-- One row per raw response and question, with the text or the number given.
SELECT response_id, column_name, answer, NULL AS number, answer IS NULL AS is_missing
FROM survey_responses UNPIVOT INCLUDE NULLS (answer FOR column_name IN ($texts))
UNION ALL
SELECT response_id, column_name, NULL, number, number IS NULL OR isnan(number)
FROM survey_responses UNPIVOT INCLUDE NULLS (number FOR column_name IN ($numbers))

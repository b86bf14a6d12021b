-- The recoded responses without a null or NaN, and without the unused columns.
SELECT response_id, $modelled FROM $recoded_responses WHERE is_complete

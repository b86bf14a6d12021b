-- The complete, recoded responses of either class.
SELECT *, (had_heart_attack = 'Yes')::DOUBLE AS label
FROM $recoded_responses
WHERE is_complete AND had_heart_attack IN ('Yes', 'No')

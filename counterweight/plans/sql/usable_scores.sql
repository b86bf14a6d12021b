-- The logged rows with a usable label, prediction and score.
SELECT model_name, case_id, data_split, label, prediction, score FROM $scores

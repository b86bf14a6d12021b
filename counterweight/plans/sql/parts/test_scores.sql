-- The usable logged rows of the test split.
SELECT * FROM $scores WHERE data_split = 'test'

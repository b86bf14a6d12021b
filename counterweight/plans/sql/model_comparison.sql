-- Accuracy and AUC per model and split, and the rank by test AUC.
WITH scores AS (
    SELECT *, [model_name, data_split] AS series
    FROM $scores
    WHERE data_split IN ('train', 'test')
),
figures AS (
    SELECT model_name,
           count(*) FILTER (data_split = 'train') AS n_train,
           count(*) FILTER (data_split = 'test') AS n_test,
           avg((label = prediction)::INT) FILTER (data_split = 'train') AS train_accuracy,
           avg((label = prediction)::INT) FILTER (data_split = 'test') AS test_accuracy,
           max(auc) FILTER (data_split = 'train') AS train_auc,
           max(auc) FILTER (data_split = 'test') AS test_auc
    FROM scores JOIN $rank_sum_auc USING (series)
    GROUP BY model_name
)
SELECT *,
       if(test_auc IS NULL, NULL, rank() OVER (ORDER BY round(test_auc, 9) DESC))::INT AS test_rank
FROM figures

-- The scaled numbers, then the category indexes, of each labelled response.
WITH scaled AS (
    SELECT response_id,
           list(if(low = high, 0.5, (x - low) / (high - low))
                ORDER BY list_position($numeric_names, feature)) AS numbers
    FROM $labelled UNPIVOT (x FOR feature IN ($numeric))
    JOIN $numeric_ranges USING (feature)
    GROUP BY response_id
)
SELECT response_id, label, numbers || features[:28] AS features
FROM $feature_vectors JOIN scaled USING (response_id)

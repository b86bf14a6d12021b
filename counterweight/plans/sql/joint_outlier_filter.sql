-- The responses with a value outside the fences of all raw values.
WITH numbers AS (
    SELECT *, quantile_disc(x, [0.25, 0.75]) OVER (PARTITION BY feature) AS q
    FROM $raw_numbers
    WHERE feature IN $numeric_names
)
SELECT response_id, count(*)::INT AS n_outlying,
       string_agg(feature, ',' ORDER BY list_position($numeric_names, feature)) AS outlying_features
FROM numbers
WHERE x < q[1] - 1.5 * (q[2] - q[1]) OR x > q[2] + 1.5 * (q[2] - q[1])
GROUP BY response_id

-- Quartiles, fences and outliers per state and numeric feature.
WITH quartiles AS (
    SELECT state_name, feature, list(x) AS xs,
           quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM $raw_numbers
    WHERE feature IN $numeric_names
    GROUP BY state_name, feature
)
SELECT state_name, feature, len(xs) AS n_values, q1, q3, lower_fence, upper_fence,
       len([x FOR x IN xs IF x < lower_fence OR x > upper_fence]) AS n_outside
FROM quartiles

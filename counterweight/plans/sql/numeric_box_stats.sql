-- Quartiles, whiskers and outlier counts per feature.
SELECT feature, count(*) AS n_rows, q1, q2, q3,
       least(min(x) FILTER (x >= lower_fence), q1) AS whisker_low,
       greatest(max(x) FILTER (x <= upper_fence), q3) AS whisker_high,
       count(*) FILTER (x < lower_fence) AS n_below,
       count(*) FILTER (x > upper_fence) AS n_above
FROM $boxed_numbers
GROUP BY feature, q1, q2, q3

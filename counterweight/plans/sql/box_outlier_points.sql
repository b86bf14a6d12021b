-- The distinct values beyond the box plot's fences.
SELECT feature, x AS point_value, if(x < lower_fence, 'low', 'high') AS side, count(*) AS n_rows
FROM $boxed_numbers
WHERE x < lower_fence OR x > upper_fence
GROUP BY ALL

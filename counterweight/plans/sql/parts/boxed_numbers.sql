-- Each distinct response's numbers beside their feature's interpolated quartiles and fences.
WITH numbers AS MATERIALIZED $distinct_numbers,
sorted AS (SELECT feature, list(x ORDER BY x) AS xs FROM numbers GROUP BY feature),
quartiles AS (
    SELECT feature,
           [xs[floor(p)::INT + 1] + (xs[ceil(p)::INT + 1] - xs[floor(p)::INT + 1]) * (p - floor(p))
            FOR p IN [(len(xs) - 1) * k / 4 FOR k IN [1, 2, 3]]] AS q
    FROM sorted
)
SELECT feature, x, q[1] AS q1, q[2] AS q2, q[3] AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM numbers JOIN quartiles USING (feature)

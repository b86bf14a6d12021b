-- One row per distinct response and outlier pass that it enters, and whether it survives that pass.
WITH RECURSIVE passes AS (
    SELECT response_id, [$numeric] AS xs, 0 AS pass_no, NULL::DOUBLE[] AS q, true AS survives
    FROM $distinct_responses
    UNION ALL
    SELECT response_id, xs, pass_no + 1, quartiles,
           xs[pass_no + 1] BETWEEN quartiles[1] - 1.5 * (quartiles[2] - quartiles[1])
                               AND quartiles[2] + 1.5 * (quartiles[2] - quartiles[1])
    FROM (
        SELECT *, quantile_disc(xs[pass_no + 1], [0.25, 0.75]) OVER () AS quartiles
        FROM passes
        WHERE survives AND pass_no < len(xs)
    )
)
SELECT response_id, pass_no, q[1] AS q1, q[2] AS q3, survives FROM passes WHERE pass_no > 0

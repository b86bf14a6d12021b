-- The Gaussian kernel density of each feature at 200 points, summed over all of its values.
WITH numbers AS MATERIALIZED $distinct_numbers,
points AS (
    SELECT feature, bandwidth, point_no, low + point_no * (high - low) / 199 AS x
    FROM (
        SELECT feature, min(x) AS low, max(x) AS high, unnest(range(200)) AS point_no,
               stddev_samp(x) * pow(count(*), -0.2) AS bandwidth
        FROM numbers
        GROUP BY feature
        HAVING low < high
    )
),
curves AS (
    SELECT feature, point_no, points.x, bandwidth,
           avg(exp(-pow((points.x - numbers.x) / bandwidth, 2) / 2))
               / (bandwidth * sqrt(2 * pi())) AS height
    FROM points JOIN numbers USING (feature)
    GROUP BY feature, point_no, points.x, bandwidth
)
SELECT feature, point_no::INT AS point_no, x, bandwidth, if(height < 1e-12, 0, height) AS density
FROM curves

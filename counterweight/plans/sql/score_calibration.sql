-- Mean score against observed rate per tenth of the score range.
SELECT model_name, least(floor(score * 10), 9)::INT AS bin_no, count(*) AS n_cases,
       count(*) FILTER (label = 1) AS n_positive, avg(score) AS mean_score,
       avg(label) AS observed_rate, avg(pow(score - label, 2)) AS squared_error
FROM $test_cases
GROUP BY ALL

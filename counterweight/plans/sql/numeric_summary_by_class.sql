-- Summary figures per numeric column and class.
SELECT feature AS column_name, had_heart_attack, count(*) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, median(x) AS median_value,
       max(x) AS max_value
FROM $raw_numbers
WHERE had_heart_attack IN ('Yes', 'No')
GROUP BY ALL

-- Every test row judged at each of the 101 thresholds.
SELECT model_name, threshold_pct::INT AS threshold_pct,
       count(*) FILTER (label = 1 AND score > threshold_pct / 100) AS tp,
       count(*) FILTER (label = 0 AND score > threshold_pct / 100) AS fp,
       count(*) FILTER (label = 1) - tp AS fn,
       count(*) FILTER (label = 0) - fp AS tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       tp / nullif(tp + fp, 0) AS ppv, (tp + tn) / count(*) AS accuracy
FROM (SELECT *, unnest(range(101)) AS threshold_pct FROM $test_scores)
GROUP BY model_name, threshold_pct

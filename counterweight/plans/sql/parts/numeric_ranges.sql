-- The extremes of each numeric feature over the labelled responses.
SELECT feature, min(x) AS low, max(x) AS high
FROM $labelled UNPIVOT (x FOR feature IN ($numeric))
GROUP BY feature

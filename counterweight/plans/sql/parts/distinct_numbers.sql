-- The numeric features of the distinct responses, one row per value.
SELECT feature, x
FROM $distinct_responses UNPIVOT (x FOR feature IN ($numeric))

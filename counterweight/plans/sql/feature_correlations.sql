-- Pearson's r for each pair of variables: the features in order, then the label.
WITH variables AS (SELECT list_append($features_names, 'label') AS names),
pairs AS (
    SELECT names, a, unnest(range(a + 1, len(names) + 1)) AS b
    FROM (SELECT names, generate_subscripts(names, 1) AS a FROM variables)
),
vectors AS (SELECT list_append(features, label) AS xs FROM $feature_vectors)
SELECT names[a] AS variable_a, names[b] AS variable_b,
       if(min(xs[a]) < max(xs[a]) AND min(xs[b]) < max(xs[b]), corr(xs[a], xs[b]), NULL)
           AS pearson_r
FROM pairs LEFT JOIN vectors ON xs IS NOT NULL
GROUP BY variable_a, variable_b

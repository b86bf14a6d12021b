-- The feature vectors, one row per response and feature.
SELECT response_id, label, unnest($features_names) AS feature,
       unnest(range(len(features))) AS place, unnest(features) AS x
FROM $feature_vectors

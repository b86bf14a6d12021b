-- The two classes of the cleaned responses, and the copies that would balance them.
WITH counts AS (
    SELECT count(*) FILTER (had_heart_attack = 'Yes') AS n_yes,
           count(*) FILTER (had_heart_attack = 'No') AS n_no, count(*) AS n_rows
    FROM $clean_survey
)
SELECT if(n_yes > n_no, 'Yes', 'No') AS majority_class,
       if(n_yes > n_no, 'No', 'Yes') AS minority_class,
       greatest(n_yes, n_no) AS n_majority, least(n_yes, n_no) AS n_minority,
       n_rows - n_yes - n_no AS n_other,
       n_majority / nullif(n_minority, 0) AS imbalance_ratio,
       n_majority // nullif(n_minority, 0) AS replication_factor,
       n_majority - replication_factor * n_minority AS n_remainder
FROM counts

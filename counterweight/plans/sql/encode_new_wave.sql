-- Each message with all its numbers, encoded with the main wave's ranges and vocabularies.
WITH messages AS MATERIALIZED $recoded_messages,
vocabularies AS MATERIALIZED $category_vocabularies,
scaled AS (
    SELECT message_id,
           list(if(low = high, 0.5, (x - low) / (high - low))
                ORDER BY list_position($numeric_names, feature)) AS numbers
    FROM messages UNPIVOT (x FOR feature IN ($numeric))
    JOIN $numeric_ranges USING (feature)
    WHERE NOT isnan(x)
    GROUP BY message_id
    HAVING count(*) = 5
),
indexed AS (
    SELECT message_id, count(*) - count(answer_index) AS n_unseen,
           list(coalesce(answer_index, n_answers)::DOUBLE
                ORDER BY list_position($categorical_names, feature)) AS indexes
    FROM messages UNPIVOT INCLUDE NULLS (answer FOR feature IN ($categorical))
    JOIN (SELECT feature, count(*) AS n_answers FROM vocabularies GROUP BY feature) USING (feature)
    LEFT JOIN vocabularies USING (feature, answer)
    GROUP BY message_id
)
SELECT message_id, response_id,
       (CASE had_heart_attack WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END)::DOUBLE AS label,
       numbers || indexes AS features, n_unseen::INT AS n_unseen
FROM messages JOIN scaled USING (message_id) JOIN indexed USING (message_id)

-- The category indexes, then the numbers, of each labelled response.
SELECT response_id, label,
       list(answer_index::DOUBLE ORDER BY list_position($categorical_names, feature))
           || [$numeric] AS features
FROM $labelled UNPIVOT (answer FOR feature IN ($categorical))
JOIN $category_vocabularies USING (feature, answer)
GROUP BY response_id, label, $numeric

-- Each answer's rank by frequency within its feature.
SELECT feature, answer, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, answer) - 1)::INT
           AS answer_index
FROM $labelled UNPIVOT (answer FOR feature IN ($categorical))
GROUP BY feature, answer

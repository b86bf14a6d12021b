-- What each saved term adds to the log odds of each row of `forms` that has all its numbers.
WITH usable AS (
    SELECT * FROM forms WHERE len([x FOR x IN [$numeric] IF NOT isnan(x)]) = 5
),
inputs AS (
    SELECT form_id, term_id, coalesce(list_position(answers, answer) - 1, len(answers)) AS x
    FROM usable UNPIVOT INCLUDE NULLS (answer FOR term IN ($categorical))
    JOIN saved_model_terms USING (term)
    UNION ALL
    SELECT form_id, term_id,
           if(scale_min = scale_max, 0.5, (number - scale_min) / (scale_max - scale_min))
    FROM usable UNPIVOT (number FOR term IN ($numeric))
    JOIN saved_model_terms USING (term)
    UNION ALL
    SELECT form_id, term_id, 1
    FROM (SELECT form_id, 'intercept' AS term FROM usable)
    JOIN saved_model_terms USING (term)
)
SELECT model_name, form_id, term_id, term, x, coefficient * x AS contribution
FROM inputs JOIN saved_model_terms USING (term_id)

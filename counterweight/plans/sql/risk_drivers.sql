-- The three largest contributions to each of the champion's positive predictions.
WITH forms AS (SELECT response_id AS form_id, * FROM $recoded_responses)
SELECT form_id AS response_id,
       (row_number() OVER (PARTITION BY form_id ORDER BY contribution DESC, term_id))::INT
           AS driver_no,
       term AS feature, contribution, probability
FROM $saved_contributions JOIN $saved_scores USING (model_name, form_id)
WHERE model_name = 'champion' AND prediction = 1 AND term <> 'intercept'
QUALIFY driver_no <= 3

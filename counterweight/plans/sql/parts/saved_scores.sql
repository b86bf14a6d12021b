-- The probability, under each saved model, of each row of `forms` that has all its numbers.
SELECT model_name, form_id, 1 / (1 + exp(-sum(contribution ORDER BY term_id))) AS probability,
       (probability > 0.5)::DOUBLE AS prediction
FROM $saved_contributions
GROUP BY model_name, form_id

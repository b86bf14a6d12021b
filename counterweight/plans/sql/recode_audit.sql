-- Per rule, the rows that held its old value, and its new value before and after recoding.
WITH cells AS (
    SELECT cell.column_name, answer, coalesce(new_value, answer) AS recoded
    FROM $answer_cells AS cell
    LEFT JOIN recode_rules AS rule ON cell.column_name = rule.column_name AND answer = old_value
)
SELECT rule_id, column_name, old_value, new_value,
       count(*) FILTER (answer = old_value) AS n_changed,
       count(*) FILTER (answer = new_value) AS n_new_before,
       count(*) FILTER (recoded = new_value) AS n_new_after
FROM recode_rules LEFT JOIN cells USING (column_name)
GROUP BY ALL

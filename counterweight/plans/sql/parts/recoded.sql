-- The rows of `raw` with the rules applied, and whether each has its id and all of its answers.
WITH rules AS (
    SELECT map_from_entries(list((column_name || ':' || old_value, new_value))) FROM recode_rules
)
SELECT * EXCLUDE (rules, $categorical),
       coalesce(rules[alias(COLUMNS($categorical_names)) || ':' || COLUMNS($categorical_names)],
                COLUMNS($categorical_names)) AS "\0",
       list_count([$texts]) = 34
           AND len([x FOR x IN [$numbers] IF NOT isnan(x)]) = 6
           AND response_id IS NOT NULL AS is_complete
FROM (SELECT *, (FROM rules) AS rules FROM raw)

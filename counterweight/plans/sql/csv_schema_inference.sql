-- The narrowest type that fits each column, and its number of nulls.
WITH header AS (
    SELECT unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no
    FROM $csv_fields
    WHERE line_no = 1 AND file_id = (SELECT min(file_id) FROM survey_csv_lines)
),
counts AS (
    SELECT column_no, count(*) AS n_lines, count(fields[column_no]) AS n_values,
           count(ints[column_no]) AS n_ints, count(bigints[column_no]) AS n_bigints,
           count(doubles[column_no]) AS n_doubles
    FROM (SELECT *, unnest(range(1, 42)) AS column_no FROM $csv_cells WHERE NOT is_blank)
    GROUP BY column_no
)
SELECT column_no::INT AS column_no, column_name,
       CASE n_values WHEN 0 THEN 'string' WHEN n_ints THEN 'int' WHEN n_bigints THEN 'bigint'
                     WHEN n_doubles THEN 'double' ELSE 'string' END AS data_type,
       coalesce(n_lines - n_values, 0) AS n_null
FROM header LEFT JOIN counts USING (column_no)

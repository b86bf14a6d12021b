-- Rows, complete rows and complete class members per export.
WITH parsed AS (
    SELECT file_id, fields[2] AS target,
           list_count(fields[:41]) = 41 AND bigints[1] IS NOT NULL AND ints[33] IS NOT NULL
               AND len([n FOR n IN [31, 32, 34, 35, 37] IF NOT isnan(doubles[n])]) = 5
               AS is_complete
    FROM $csv_cells
    WHERE NOT is_blank
)
SELECT file_id, count(*) AS n_rows, count(*) FILTER (is_complete) AS n_complete,
       count(*) FILTER (is_complete AND target = 'Yes') AS n_yes,
       count(*) FILTER (is_complete AND target = 'No') AS n_no
FROM parsed
GROUP BY file_id

-- The broken data lines, each with the first reason that applies.
SELECT line_id, file_id, line_no,
       CASE WHEN is_blank THEN 'empty_line'
            WHEN len(regexp_extract_all(line_text, '"')) & 1 = 1 THEN 'unclosed_quote'
            WHEN len(fields) < 41 THEN 'too_few_fields'
            WHEN len(fields) > 41 THEN 'too_many_fields'
            WHEN bigints[1] IS NULL THEN 'bad_id'
            WHEN fields[33] IS NOT NULL AND ints[33] IS NULL THEN 'bad_number'
            WHEN list_bool_or([fields[n] IS NOT NULL AND doubles[n] IS NULL
                               FOR n IN [31, 32, 34, 35, 37]]) THEN 'bad_number'
       END AS reason,
       line_text
FROM $csv_cells
WHERE reason IS NOT NULL

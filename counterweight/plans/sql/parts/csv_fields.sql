-- Every line split into its fields, with quotes resolved and empty fields as nulls.
SELECT *,
       [nullif(CASE WHEN starts_with(field, '"')
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1)] AS fields,
       regexp_full_match(line_text, ' *') AS is_blank
FROM survey_csv_lines

-- The data lines with every field also read as each kind of number, or null if it is not one.
SELECT *,
       [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS INT), NULL) FOR f IN fields] AS ints,
       [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL)
        FOR f IN fields] AS bigints,
       [if(regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'),
           try_cast(f AS DOUBLE), NULL) FOR f IN fields] AS doubles
FROM $csv_fields
WHERE line_no <> 1

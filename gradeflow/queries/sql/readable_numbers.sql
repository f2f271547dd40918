-- The texts of `texts` that are numbers, as a grade and as a weight.
SELECT DISTINCT
    text,
    TRY_CAST(TRY_CAST(trim(text, ' ') AS DECIMAL(30, 4)) AS DECIMAL(9, 4)) AS grade,
    TRY_CAST(TRY_CAST(trim(text, ' ') AS DECIMAL(30, 6)) AS DECIMAL(9, 6)) AS weight
FROM texts
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')

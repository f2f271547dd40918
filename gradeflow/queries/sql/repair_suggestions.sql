WITH typed AS (
    SELECT source_table, column_name, raw_text, count(*) AS cells, regexp_extract(
        replace(raw_text, ',', '.'),
        '^ *([+-]?\d+(?:\.\d+)?)( *%| +[A-Za-z]+| */ *([+-]?\d+(?:\.\d+)?))? *$',
        ['value', 'rest', 'divisor']
    ) AS parts
    FROM ({{rejected_cells}})
    GROUP BY source_table, column_name, raw_text
)
SELECT
    source_table, column_name, raw_text, cells,
    CASE
        WHEN parts.divisor <> '' THEN 'fraction'
        WHEN parts.rest LIKE '%\%' ESCAPE '\' THEN 'percentage'
        WHEN parts.rest <> '' THEN 'unit'
        WHEN parts.value <> '' AND contains(raw_text, ',') THEN 'decimal_comma'
    END AS habit,
    TRY_CAST(parts.value AS DOUBLE) * CASE
        WHEN habit IN ('decimal_comma', 'unit') THEN 1
        WHEN habit IS NOT NULL THEN if(source_table = 'pesos_csv', 1, 10)
            / if(habit = 'percentage', 100, nullif(TRY_CAST(parts.divisor AS DOUBLE), 0))
    END AS suggestion
FROM typed

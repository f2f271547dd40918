WITH texts AS (
    SELECT DISTINCT 'feed_items' AS source_table, load_id AS record_id, pos, column_name, text
    FROM feed_items UNPIVOT (text FOR column_name IN (valor, nota))
    UNION ALL
    SELECT 'notas_manuais', line_no, 0, column_name, text
    FROM notas_manuais UNPIVOT (text FOR column_name IN (valor_maximo, nota_obtida))
    UNION ALL
    SELECT 'pesos_csv', line_no, 0, column_name, text
    FROM pesos_csv UNPIVOT (text FOR column_name IN (COLUMNS('^peso_')))
),
numbers AS ({{readable_numbers}})
SELECT source_table, record_id, pos, column_name, text AS raw_text
FROM texts LEFT JOIN numbers USING (text)
WHERE if(source_table = 'pesos_csv', weight IS NULL, grade IS NULL)
  AND (source_table = 'feed_items' OR text NOT IN ({{missing_markers}}))

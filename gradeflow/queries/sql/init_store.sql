WITH counts AS (
    SELECT 'materias' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM materias
    UNION ALL BY NAME
    SELECT 'avaliacoes' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM avaliacoes
    UNION ALL BY NAME
    SELECT 'pesos' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM pesos
    UNION ALL BY NAME
    SELECT 'historico_alertas' AS table_name, count(*) AS table_rows, count(COLUMNS(*))
    FROM historico_alertas WHERE false
)
SELECT
    table_name, column_name,
    CASE
        WHEN starts_with(column_name, 'id_') OR column_name = 'cod_prova' THEN 'bigint'
        WHEN starts_with(column_name, 'peso_') THEN 'decimal(9,6)'
        WHEN starts_with(column_name, 'nota_') OR column_name = 'valor_maximo' THEN 'decimal(9,4)'
        WHEN column_name = 'data_alerta' THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    table_rows, filled
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, table_rows))))

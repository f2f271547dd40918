WITH lines AS (
    SELECT [
        'Código', 'Disciplina', 'P1', 'P2', 'P3', 'P4', 'T1', 'T2', 'T3', 'T4',
        'Meta', 'Nota Atual', 'Status'
    ] AS cells, true AS is_header
    UNION ALL
    SELECT [codigo, disciplina] || list_transform(
        [p1, p2, p3, p4, t1, t2, t3, t4, meta, nota_atual],
        lambda number: if(number = 0, '', number::VARCHAR)
    ) || [status], false
    FROM ({{detail_report}})
)
SELECT
    column_no::INTEGER AS column_no, any_value(cell) FILTER (is_header) AS header,
    greatest(max(length(cell)) + 3, 10)::INTEGER AS width
FROM (SELECT unnest(cells) AS cell, unnest(range(1, 14)) AS column_no, is_header FROM lines)
GROUP BY column_no

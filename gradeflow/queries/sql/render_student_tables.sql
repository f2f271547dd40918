WITH report AS ({{performance_report}}),
lines AS (
    SELECT DISTINCT id_aluno, 0 AS line_no,
        ['cod_disc', 'disciplina', 'meta_aprovacao', 'nota_final_ponderada', 'status'] AS cells
    FROM report
    UNION ALL
    SELECT
        id_aluno,
        row_number() OVER (ORDER BY cod_disc, disciplina NULLS LAST, nota_final_ponderada, status),
        [cod_disc, coalesce(disciplina, ''), '6.00', printf('%.2f', nota_final_ponderada), status]
    FROM report
),
padded AS (
    SELECT
        *,
        lpad(cell, (max(length(cell)) OVER (PARTITION BY id_aluno, place))::INTEGER, ' ') AS text
    FROM (SELECT id_aluno, line_no, unnest(cells) AS cell, unnest(range(5)) AS place FROM lines)
)
SELECT id_aluno, string_agg(line, chr(10) ORDER BY line_no) AS table_text
FROM (
    SELECT id_aluno, line_no, string_agg(text, ' ' ORDER BY place) AS line FROM padded GROUP BY ALL
)
GROUP BY id_aluno

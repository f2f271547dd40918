WITH cells AS (
    SELECT
        line_no, id_aluno, id_turma_disc, cod_prova,
        list_filter(
            [COLUMNS(* EXCLUDE (line_no, id_aluno, id_turma_disc, cod_prova))],
            lambda cell: cell NOT IN ({{missing_markers}})
        )[1] AS '\0'
    FROM notas_manuais
),
texts AS (SELECT valor_maximo AS text FROM cells UNION SELECT nota_obtida FROM cells),
numbers AS ({{readable_numbers}})
SELECT
    cells.* REPLACE (top.grade AS valor_maximo, got.grade AS nota_obtida),
    (cells.valor_maximo IS NOT NULL AND top.grade IS NULL)
        OR (cells.nota_obtida IS NOT NULL AND got.grade IS NULL) AS rejected
FROM cells
LEFT JOIN numbers top ON top.text = cells.valor_maximo
LEFT JOIN numbers got ON got.text = cells.nota_obtida

WITH texts AS (SELECT valor AS text FROM feed_items UNION SELECT nota FROM feed_items),
numbers AS ({{readable_numbers}})
SELECT DISTINCT
    load_id, pos, fetched_at, id_aluno, idturmadisc AS id_turma_disc, coddisc AS cod_disc,
    disciplina, codturma AS cod_turma, situacao, codprova AS cod_prova, prova, etapa,
    top.grade AS valor_maximo, got.grade AS nota_obtida, dtprova AS data_prova,
    (valor IS NOT NULL AND top.grade IS NULL)
        OR (nota IS NOT NULL AND got.grade IS NULL) AS rejected
FROM feed_items
LEFT JOIN numbers top ON top.text = valor
LEFT JOIN numbers got ON got.text = nota

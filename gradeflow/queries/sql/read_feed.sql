WITH written AS (
    SELECT payload_id, id_aluno, unnest(items) AS item, unnest(range(len(items)))::INTEGER AS pos
    FROM ({{payload_lists}})
    WHERE verdict = 'ok'
),
members AS (
    SELECT payload_id, id_aluno, pos, key, arg_max_null(value, id) AS value
    FROM written, json_each(item)
    GROUP BY ALL
),
items AS (
    SELECT payload_id, id_aluno, pos, json_group_object(coalesce(key, ''), value) AS item
    FROM written LEFT JOIN members USING (payload_id, id_aluno, pos)
    GROUP BY payload_id, id_aluno, pos
),
texts AS (
    SELECT unnest(json_extract_string(item, ['IDTURMADISC', 'CODPROVA', 'VALOR', 'NOTA'])) AS text
    FROM items
),
numbers AS ({{readable_numbers}}),
ids AS (
    SELECT DISTINCT text, TRY_CAST(split_part(trim(text, ' '), '.', 1) AS BIGINT) AS id
    FROM texts
    WHERE regexp_full_match(text, ' *[+-]?[0-9]+(\.0)? *')
)
SELECT
    payload_id, pos, id_aluno, section.id AS id_turma_disc,
    item ->> 'CODDISC' AS cod_disc, item ->> 'DISCIPLINA' AS disciplina,
    item ->> 'CODTURMA' AS cod_turma, item ->> 'SITUACAO' AS situacao, number.id AS cod_prova,
    item ->> 'PROVA' AS prova, item ->> 'ETAPA' AS etapa,
    top.grade AS valor_maximo, got.grade AS nota_obtida, item ->> 'DTPROVA' AS data_prova,
    list_count(json_extract_string(item, ['IDTURMADISC', 'CODPROVA', 'VALOR', 'NOTA']))
        > list_count([section.id, number.id]) + list_count([top.grade, got.grade]) AS rejected
FROM items
LEFT JOIN ids section ON section.text = (item ->> 'IDTURMADISC')
LEFT JOIN ids number ON number.text = (item ->> 'CODPROVA')
LEFT JOIN numbers top ON top.text = (item ->> 'VALOR')
LEFT JOIN numbers got ON got.text = (item ->> 'NOTA')

WITH items AS ({{keyed_items}}),
kept AS (
    SELECT DISTINCT ON (id_aluno, id_turma_disc, prova) * FROM items ORDER BY load_id DESC, pos DESC
),
fresh AS (
    SELECT DISTINCT ON (id_aluno, id_turma_disc, prova) *
    FROM items
    ORDER BY fetched_at DESC, load_id DESC, pos DESC
)
SELECT
    id_aluno, id_turma_disc, prova, kept.load_id AS kept_load, kept.nota_obtida AS kept_grade,
    fresh.load_id AS fresh_load, fresh.nota_obtida AS fresh_grade,
    (epoch_us(fresh.fetched_at) - epoch_us(kept.fetched_at)) // 1000000 AS seconds_stale
FROM kept JOIN fresh USING (id_aluno, id_turma_disc, prova)
WHERE kept.nota_obtida IS DISTINCT FROM fresh.nota_obtida

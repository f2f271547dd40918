-- Within a run, an item's number in its key and its number among equal grades rise in step.
WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY id_aluno, id_turma_disc, prova ORDER BY load_id, pos) AS n,
        row_number() OVER (
            PARTITION BY id_aluno, id_turma_disc, prova, nota_obtida ORDER BY load_id, pos
        ) AS n_of_grade
    FROM ({{keyed_items}})
),
runs AS (
    SELECT
        id_aluno, id_turma_disc, prova, nota_obtida, min(n) AS first_n, min(load_id) AS from_load,
        arg_min(fetched_at, n) AS first_fetched_at, count(*) AS sightings
    FROM numbered
    GROUP BY id_aluno, id_turma_disc, prova, nota_obtida, n - n_of_grade
)
SELECT
    id_aluno, id_turma_disc, prova, (row_number() OVER versions)::INTEGER AS version_no,
    nota_obtida, from_load, lead(from_load) OVER versions AS to_load, first_fetched_at, sightings
FROM runs
WINDOW versions AS (PARTITION BY id_aluno, id_turma_disc, prova ORDER BY first_n)

WITH texts AS (SELECT data_prova AS text FROM avaliacoes),
coming AS (
    SELECT id_aluno, cod_disc, materias.disciplina, prova, min(day) AS due
    FROM materias
    JOIN avaliacoes USING (id_aluno, id_turma_disc)
    JOIN ({{readable_dates}}) ON text = data_prova
    WHERE day >= DATE '2026-08-01'
    GROUP BY ALL
),
ungraded AS (
    SELECT id_aluno, cod_disc, disciplina, prova, (10 * coalesce(max(weight), 0))::DOUBLE AS points
    FROM (SELECT *, unnest(labels) AS prova, unnest(weights) AS weight FROM ({{scores}}))
    WHERE grades[prova] IS NULL
    GROUP BY ALL
    HAVING max(score) < 6
)
SELECT
    u.id_aluno,
    (row_number() OVER (
        PARTITION BY u.id_aluno
        ORDER BY due, points DESC, u.cod_disc, u.disciplina NULLS LAST, u.prova
    ))::INTEGER AS step_no,
    u.cod_disc, u.disciplina, u.prova, due, points
FROM ungraded u
JOIN coming c ON u.id_aluno = c.id_aluno AND u.cod_disc = c.cod_disc AND u.prova = c.prova
    AND u.disciplina IS NOT DISTINCT FROM c.disciplina

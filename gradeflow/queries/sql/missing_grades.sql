SELECT
    id_aluno, id_turma_disc, prova, count(*) OVER class AS enrolled,
    count(grade) OVER class AS graded, copies IS NOT NULL AS listed
FROM (
    SELECT
        id_aluno, id_turma_disc,
        unnest(['P1', 'P2', 'P3', 'P4', 'T1', 'T2', 'T3', 'T4']) AS prova
    FROM materias
)
LEFT JOIN (
    SELECT id_aluno, id_turma_disc, prova, max(nota_obtida) AS grade, count(*) AS copies
    FROM avaliacoes
    GROUP BY ALL
) USING (id_aluno, id_turma_disc, prova)
WINDOW class AS (PARTITION BY id_turma_disc, prova)
QUALIFY grade IS NULL AND graded > enrolled / 2

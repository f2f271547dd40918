-- One row per student, code and name, with a map from label to best grade.
WITH best AS (
    SELECT id_aluno, cod_disc, materias.disciplina, prova, max(nota_obtida) AS grade
    FROM materias JOIN avaliacoes USING (id_aluno, id_turma_disc)
    WHERE prova IS NOT NULL AND nota_obtida IS NOT NULL
    GROUP BY ALL
),
courses AS (
    SELECT id_aluno, cod_disc, disciplina, count(*) AS sections
    FROM materias
    WHERE cod_disc IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT map(list(prova), list(grade))
    FROM best
    WHERE best.id_aluno = courses.id_aluno AND best.cod_disc = courses.cod_disc
      AND best.disciplina IS NOT DISTINCT FROM courses.disciplina
) AS grades
FROM courses

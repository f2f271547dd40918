SELECT
    (3 - grouping(cod_disc) - grouping(cod_turma) - grouping(prova))::INTEGER AS depth,
    cod_disc, cod_turma, prova, count(*) AS assessments, count(nota_obtida) AS graded,
    count(DISTINCT id_aluno) AS students, avg(nota_obtida)::DOUBLE AS mean_grade
FROM materias JOIN avaliacoes USING (id_aluno, id_turma_disc)
WHERE cod_disc IS NOT NULL
GROUP BY ROLLUP (cod_disc, cod_turma, prova)
HAVING count(*) > 0

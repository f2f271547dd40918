-- The stored sections after applying `writes` in the order of their `arrival`.
SELECT id_aluno, id_turma_disc, cod_disc, disciplina, cod_turma, situacao
FROM (FROM materias UNION ALL BY NAME FROM writes)
QUALIFY id_turma_disc IS NULL
    OR rank() OVER (PARTITION BY id_aluno, id_turma_disc ORDER BY arrival DESC NULLS LAST) = 1

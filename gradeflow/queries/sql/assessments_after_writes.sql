-- The stored assessments after applying `writes` in the order of their `arrival`.
SELECT
    id_aluno, id_turma_disc, cod_prova, disciplina, prova, etapa, valor_maximo, nota_obtida,
    data_prova
FROM (FROM avaliacoes UNION ALL BY NAME FROM writes)
QUALIFY id_turma_disc IS NULL OR prova IS NULL OR rank() OVER (
    PARTITION BY id_aluno, id_turma_disc, prova ORDER BY arrival DESC NULLS LAST
) = 1

-- The alerts of merging the item feed, without the ids that the job is free to choose.
SELECT
    id_aluno, id_turma_disc, prova, cod_prova, nota_obtida AS nota_nova,
    TIMESTAMPTZ '2027-01-01 00:00:00+00' AS data_alerta
FROM ({{upsert_assessments}})
ANTI JOIN avaliacoes USING (id_aluno, id_turma_disc, prova, nota_obtida)
WHERE id_turma_disc IS NOT NULL AND prova IS NOT NULL AND nota_obtida IS NOT NULL

SELECT
    id_alerta, id_aluno, id_turma_disc, cod_prova, nota_nova, list_max(grades) AS stored_grade,
    CASE
        WHEN grades IS NULL THEN 'no_assessment'
        WHEN list_count(grades) = 0 THEN 'withdrawn'
        ELSE 'changed'
    END AS finding
FROM (
    SELECT DISTINCT ON (id_aluno, id_turma_disc, cod_prova) *
    FROM historico_alertas
    WHERE id_turma_disc IS NOT NULL AND cod_prova IS NOT NULL AND nota_nova IS NOT NULL
    ORDER BY id_alerta DESC
)
LEFT JOIN (
    SELECT id_aluno, id_turma_disc, cod_prova, list(nota_obtida) AS grades
    FROM avaliacoes
    GROUP BY ALL
) USING (id_aluno, id_turma_disc, cod_prova)
WHERE NOT coalesce(list_contains(grades, nota_nova), false)

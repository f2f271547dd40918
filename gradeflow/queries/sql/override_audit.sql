SELECT
    line_no, id_aluno, id_turma_disc, prova, old_grade, nota_obtida AS new_grade,
    CASE
        WHEN id_turma_disc IS NULL OR prova IS NULL THEN 'keyless'
        WHEN line_no < max(line_no) OVER (
            PARTITION BY id_aluno, id_turma_disc, prova
        ) THEN 'superseded'
        WHEN enrolled IS NULL THEN 'unknown_section'
        WHEN copies IS NULL THEN 'inserts'
        WHEN old_grade IS NOT DISTINCT FROM nota_obtida THEN 'same'
        WHEN old_grade IS NULL THEN 'fills'
        WHEN nota_obtida IS NULL THEN 'erases'
        WHEN nota_obtida > old_grade THEN 'raises'
        ELSE 'lowers'
    END AS effect
FROM ({{typed_overrides}})
LEFT JOIN (SELECT id_aluno, id_turma_disc, true AS enrolled FROM materias)
    USING (id_aluno, id_turma_disc)
LEFT JOIN (
    SELECT id_aluno, id_turma_disc, prova, max(nota_obtida) AS old_grade, count(*) AS copies
    FROM avaliacoes
    GROUP BY ALL
) USING (id_aluno, id_turma_disc, prova)

SELECT
    merged.cod_disc, stored.id_aluno IS NULL AS is_new,
    nullif(translate(trim(stored.situacao, ' '), {{ascii_cases}}), '') AS status_before,
    nullif(translate(trim(merged.situacao, ' '), {{ascii_cases}}), '') AS status_after,
    count(*) AS enrolments
FROM ({{upsert_sections}}) merged
LEFT JOIN materias stored
    ON stored.id_aluno = merged.id_aluno AND stored.id_turma_disc = merged.id_turma_disc
WHERE merged.id_turma_disc IS NOT NULL
GROUP BY ALL

-- A section is scored alone by naming its course after the section.
WITH own_names AS (SELECT * REPLACE (id_turma_disc::VARCHAR AS disciplina) FROM materias),
alone AS (
    WITH materias AS (FROM own_names)
    SELECT id_aluno, disciplina::BIGINT AS id_turma_disc, score FROM ({{best_scores}})
)
SELECT
    m.id_aluno, m.cod_disc, m.disciplina, count(*) AS sections,
    max(merged.score)::DOUBLE AS merged_score,
    first(id_turma_disc ORDER BY alone.score DESC, id_turma_disc DESC) AS best_section,
    max(alone.score)::DOUBLE AS best_score,
    max(merged.score) >= 6 AND max(alone.score) < 6 AS passes_only_merged
FROM materias m
JOIN alone USING (id_aluno, id_turma_disc)
JOIN ({{best_scores}}) merged ON m.id_aluno = merged.id_aluno AND m.cod_disc = merged.cod_disc
    AND m.disciplina IS NOT DISTINCT FROM merged.disciplina
GROUP BY ALL
HAVING count(*) > 1

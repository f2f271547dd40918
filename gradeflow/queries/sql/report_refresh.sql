WITH merged_sections AS ({{upsert_sections}}),
merged_assessments AS ({{upsert_assessments}}),
signed AS (
    SELECT *, -1 AS sign FROM ({{performance_report}})
    UNION ALL (
        WITH materias AS (FROM merged_sections), avaliacoes AS (FROM merged_assessments)
        SELECT *, 1 FROM ({{performance_report}})
    )
)
SELECT id_aluno, cod_disc, disciplina, nota_final_ponderada, status, sum(sign)::BIGINT AS delta
FROM signed
GROUP BY ALL
HAVING delta <> 0

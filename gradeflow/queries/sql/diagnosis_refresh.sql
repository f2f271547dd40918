WITH merged_sections AS ({{upsert_sections}}),
merged_assessments AS ({{upsert_assessments}}),
earlier AS ({{build_prompts}}),
later AS (
    WITH materias AS (FROM merged_sections), avaliacoes AS (FROM merged_assessments)
    FROM ({{build_prompts}})
)
SELECT
    id_aluno,
    CASE
        WHEN earlier.prompt IS NULL THEN 'new'
        WHEN later.prompt IS NULL THEN 'removed'
        WHEN earlier.prompt = later.prompt THEN 'kept'
        ELSE 'changed'
    END AS outcome,
    sha256(later.prompt) AS diagnosis,
    if(outcome IN ('new', 'changed'), 1, 0) AS calls
FROM earlier FULL JOIN later USING (id_aluno)

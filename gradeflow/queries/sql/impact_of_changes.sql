-- The courses whose score differs when `changed` takes the place of the assessments.
WITH earlier AS ({{best_scores}}),
later AS (WITH avaliacoes AS (FROM changed) {{best_scores}})
SELECT
    id_aluno, cod_disc, disciplina, was::DOUBLE AS score_before, becomes::DOUBLE AS score_after,
    CASE
        WHEN was < 6 AND becomes >= 6 THEN 'now_passes'
        WHEN was >= 6 AND becomes < 6 THEN 'now_fails'
        ELSE 'same_result'
    END AS effect
FROM ({{compared_scores}})
WHERE was <> becomes

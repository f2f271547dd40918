WITH officially AS (
    SELECT id_aluno, cod_disc, disciplina, CASE
        WHEN count(*) FILTER (situacao = 'Aprovado') > 0 THEN 'Aprovado'
        WHEN count(*) FILTER (situacao = 'Reprovado') = count(*) THEN 'Reprovado'
    END AS official
    FROM materias
    GROUP BY ALL
)
SELECT
    o.*, score::DOUBLE AS score,
    EXISTS (FROM pesos p WHERE p.cod_disc = o.cod_disc) AS has_weights
FROM officially o
JOIN ({{best_scores}}) s ON o.id_aluno = s.id_aluno AND o.cod_disc = s.cod_disc
    AND o.disciplina IS NOT DISTINCT FROM s.disciplina
WHERE (official = 'Aprovado' AND score < 6) OR (official = 'Reprovado' AND score >= 6)

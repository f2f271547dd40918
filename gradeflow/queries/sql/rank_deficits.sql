SELECT
    id_aluno,
    (row_number() OVER (
        PARTITION BY id_aluno ORDER BY 6 - score DESC, cod_disc, disciplina NULLS LAST
    ))::INTEGER AS priority,
    cod_disc, disciplina, score::DOUBLE AS nota_final_ponderada, (6 - score)::DOUBLE AS gap
FROM ({{scores}})
WHERE score < 6

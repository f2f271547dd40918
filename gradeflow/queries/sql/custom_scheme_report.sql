WITH scheme AS (
    SELECT
        ['P1', 'P2', 'P3', 'P4', 'T1', 'T2'] AS labels,
        ['SUB1', 'SUB1', 'SUB1', 'SUB1'] AS makeups
)
SELECT
    id_aluno, cod_disc, disciplina, 7::DOUBLE AS meta_aprovacao,
    score::DOUBLE AS nota_final_ponderada,
    if(score >= 7, 'Pass', format('Short by {}', round(7 - raw_score, 2)::DOUBLE)) AS status
FROM ({{scores_under_scheme}})

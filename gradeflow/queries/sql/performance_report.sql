SELECT
    id_aluno, cod_disc, disciplina, 6::DOUBLE AS meta_aprovacao,
    score::DOUBLE AS nota_final_ponderada,
    if(score >= 6, 'Aprovado', format('Faltam {} pts', round(6 - raw_score, 2)::DOUBLE)) AS status
FROM ({{scores}})

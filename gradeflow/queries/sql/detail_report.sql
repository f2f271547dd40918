SELECT
    id_aluno, cod_disc AS codigo, disciplina,
    shown[1] AS p1, shown[2] AS p2, shown[3] AS p3, shown[4] AS p4,
    shown[5] AS t1, shown[6] AS t2, shown[7] AS t3, shown[8] AS t4,
    6::DOUBLE AS meta, score::DOUBLE AS nota_atual,
    if(score >= 6, 'Aprovado', format('Faltam {} pts', (6 - score)::DOUBLE)) AS status
FROM (SELECT *, counted::DOUBLE[] AS shown FROM ({{scores}}))

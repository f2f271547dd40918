SELECT
    cod_disc, id_aluno, best::DOUBLE AS score,
    count(*) OVER (PARTITION BY cod_disc) AS students,
    rank() OVER (PARTITION BY cod_disc ORDER BY best DESC) AS place,
    cume_dist() OVER (PARTITION BY cod_disc ORDER BY best) AS share_at_or_below
FROM (SELECT cod_disc, id_aluno, max(score) AS best FROM ({{scores}}) GROUP BY ALL)

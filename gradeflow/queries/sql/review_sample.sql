SELECT
    cod_disc, id_aluno, best >= 6 AS passed, best::DOUBLE AS score,
    (row_number() OVER (
        PARTITION BY cod_disc, best >= 6 ORDER BY sha256(cod_disc || ':' || id_aluno)
    ))::INTEGER AS draw_no,
    count(*) OVER (PARTITION BY cod_disc, best >= 6) AS candidates
FROM (SELECT cod_disc, id_aluno, max(score) AS best FROM ({{scores}}) GROUP BY ALL)
QUALIFY draw_no <= 10

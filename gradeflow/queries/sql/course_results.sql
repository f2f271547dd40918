SELECT
    cod_disc, count(DISTINCT id_aluno) AS students, count(*) AS report_rows,
    count(*) FILTER (score >= 6) AS passed, passed / report_rows AS pass_rate,
    min(score)::DOUBLE AS lowest, avg(score)::DOUBLE AS mean_score,
    median(score::DOUBLE) AS median_score, max(score)::DOUBLE AS highest
FROM ({{scores}})
GROUP BY cod_disc

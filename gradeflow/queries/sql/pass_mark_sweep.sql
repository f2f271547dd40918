SELECT
    cod_disc, pass_mark, count(*) AS report_rows, count(*) FILTER (score >= pass_mark) AS passed,
    passed / report_rows AS pass_rate
FROM (SELECT *, unnest([5.0, 5.5, 6.0, 6.5, 7.0])::DECIMAL(3, 1) AS pass_mark FROM ({{scores}}))
GROUP BY cod_disc, pass_mark

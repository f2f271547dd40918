WITH earlier AS ({{best_scores}}),
later AS (WITH pesos AS ({{typed_weights}}) {{best_scores}})
SELECT
    cod_disc, count(*) AS results, count(*) FILTER (was <> becomes) AS changed,
    count(*) FILTER (was < 6 AND becomes >= 6) AS now_pass,
    count(*) FILTER (was >= 6 AND becomes < 6) AS now_fail,
    avg(was)::DOUBLE AS mean_before, avg(becomes)::DOUBLE AS mean_after
FROM ({{compared_scores}})
GROUP BY cod_disc

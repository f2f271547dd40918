WITH taken AS (SELECT cod_disc, count(DISTINCT id_aluno) AS takers FROM materias GROUP BY ALL),
weighted AS (
    SELECT
        cod_disc, count(*) AS copies, min(coalesce(list_sum(weights), 0)) AS lowest,
        max(coalesce(list_sum(weights), 0)) AS highest, bool_or(list_min(weights) < 0) AS negative
    FROM (SELECT cod_disc, [*COLUMNS('^peso_')] AS weights FROM pesos)
    GROUP BY cod_disc
)
SELECT
    cod_disc, coalesce(takers, 0) AS students, coalesce(copies, 0) AS weight_rows,
    lowest::DOUBLE AS lowest_total, highest::DOUBLE AS highest_total,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN takers IS NULL THEN 'unused'
        WHEN copies > 1 THEN 'repeated'
        WHEN negative THEN 'negative'
        WHEN highest <> 1 THEN 'bad_total'
        ELSE 'ok'
    END AS verdict
FROM taken FULL JOIN weighted USING (cod_disc)
WHERE cod_disc IS NOT NULL

SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (
    SELECT
        cod_disc AS codigo, count(*) AS report_rows, count(*) FILTER (score >= 6) AS passed,
        sum(score)::DOUBLE AS score_sum, count(disciplina) AS named,
        coalesce(sum(length(disciplina)), 0)::BIGINT AS name_chars
    FROM ({{scores}})
    GROUP BY cod_disc
)

-- Each day gets its own copy of every student, and the usual merges and scores do the rest.
WITH days AS (
    SELECT ['2026-09-01', '2026-10-01', '2026-11-01', '2026-12-01', '2027-01-01']::DATE[] AS days
),
dated_items AS (
    SELECT * EXCLUDE (day) REPLACE (day || ' ' || id_aluno AS id_aluno)
    FROM (SELECT *, unnest((FROM days)) AS day FROM feed_items)
    WHERE epoch_us(fetched_at) < epoch_us(day::TIMESTAMP)
),
dated_sections AS (
    SELECT * REPLACE (unnest((FROM days)) || ' ' || id_aluno AS id_aluno) FROM materias
),
dated_assessments AS (
    SELECT * REPLACE (unnest((FROM days)) || ' ' || id_aluno AS id_aluno) FROM avaliacoes
),
merged_sections AS (
    WITH feed_items AS (FROM dated_items), materias AS (FROM dated_sections)
    FROM ({{upsert_sections}})
),
merged_assessments AS (
    WITH feed_items AS (FROM dated_items), avaliacoes AS (FROM dated_assessments)
    FROM ({{upsert_assessments}})
)
SELECT
    left(id_aluno, 10)::DATE AS as_of, cod_disc, count(*) AS report_rows,
    count(*) FILTER (score >= 6) AS passed, avg(score)::DOUBLE AS mean_score
FROM (
    WITH materias AS (FROM merged_sections), avaliacoes AS (FROM merged_assessments)
    FROM ({{scores}})
)
GROUP BY ALL

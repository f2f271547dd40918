SELECT
    prova, count(*) AS assessments, count(nota_obtida) AS graded,
    count(DISTINCT id_aluno) AS students,
    nullif(regexp_extract(
        upper(regexp_replace(prova, '[^A-Za-z0-9]', '', 'g')), '^([PT][1-4]|SUB[12])$'
    ), '') AS likely_label
FROM avaliacoes
WHERE NOT regexp_full_match(prova, '[PT][1-4]|SUB[12]')
GROUP BY prova

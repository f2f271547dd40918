WITH former AS (
    SELECT id_aluno FROM materias EXCEPT SELECT id_aluno FROM materias WHERE situacao = 'Cursando'
),
stored AS (
    SELECT 'materias' AS table_name, id_aluno FROM materias
    UNION ALL SELECT 'avaliacoes', id_aluno FROM avaliacoes
    UNION ALL SELECT 'historico_alertas', id_aluno FROM historico_alertas
)
SELECT table_name, id_aluno, erased, rows_before, if(erased, 0, rows_before) AS rows_after
FROM (
    SELECT *, id_aluno IN (FROM former) AS erased
    FROM (SELECT table_name, id_aluno, count(*) AS rows_before FROM stored GROUP BY ALL)
)

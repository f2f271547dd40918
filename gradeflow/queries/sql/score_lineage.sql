WITH items AS ({{read_feed}}),
sections AS (
    WITH writes AS (SELECT *, [payload_id, pos] AS arrival FROM items)
    {{sections_after_writes}}
),
assessments AS (
    FROM (
        SELECT *, 'store' AS origin FROM avaliacoes
        UNION ALL BY NAME
        SELECT *, 'feed' AS origin, payload_id AS record_id, [0, payload_id, pos] AS arrival
        FROM items
        UNION ALL BY NAME
        SELECT *, 'correction' AS origin, line_no AS record_id, [1, line_no, 0] AS arrival
        FROM ({{typed_overrides}})
    )
    QUALIFY rank() OVER (
        PARTITION BY id_aluno, id_turma_disc, prova ORDER BY arrival DESC NULLS LAST
    ) = 1
),
components AS (
    SELECT
        unnest(['P1', 'P2', 'P3', 'P4', 'T1', 'T2', 'T3', 'T4']) AS component,
        unnest(['SUB1', 'SUB1', 'SUB2', 'SUB2']) AS makeup,
        unnest(range(1, 9)) AS place
),
candidates AS (
    SELECT
        s.id_aluno, s.cod_disc, s.disciplina, component, place, a.id_turma_disc, prova,
        nota_obtida, origin, record_id, pos,
        greatest(
            coalesce(max(nota_obtida) FILTER (prova = component) OVER course, 0),
            if(makeup IS NULL, NULL, coalesce(max(nota_obtida) FILTER (prova = makeup) OVER course, 0))
        ) AS grade
    FROM sections s CROSS JOIN components
    LEFT JOIN assessments a
        ON a.id_aluno = s.id_aluno AND a.id_turma_disc = s.id_turma_disc
        AND (prova = component OR prova = makeup)
    WHERE s.cod_disc IS NOT NULL
    WINDOW course AS (PARTITION BY s.id_aluno, s.cod_disc, s.disciplina, component)
    QUALIFY row_number() OVER (
        course
        ORDER BY nota_obtida DESC NULLS LAST, prova = component DESC NULLS LAST, a.id_turma_disc DESC
    ) = 1
),
lines AS (
    SELECT line_no, cod_disc, [*COLUMNS('^peso_')] AS cells
    FROM pesos_csv
    WHERE cod_disc NOT IN ({{missing_markers}})
),
texts AS (SELECT unnest(cells) AS text FROM lines)
SELECT
    id_aluno, cod_disc, disciplina, line_no AS weight_line, component, id_turma_disc, prova,
    nota_obtida, origin, record_id, pos, (grade * coalesce(n.weight, 0))::DOUBLE AS points
FROM candidates
LEFT JOIN lines USING (cod_disc)
LEFT JOIN (SELECT text, weight FROM ({{readable_numbers}})) n ON n.text = cells[place]

WITH verdicts AS (
    SELECT
        unnest(['no_code', 'no_assessments']) AS check_name,
        unnest([cod_disc IS NULL, NOT EXISTS (
            FROM avaliacoes a WHERE a.id_aluno = m.id_aluno AND a.id_turma_disc = m.id_turma_disc
        )]) AS fails
    FROM materias m
    UNION ALL
    SELECT
        unnest([
            'null_key', 'repeated_key', 'orphan', 'negative_grade', 'above_maximum', 'name_differs'
        ]),
        unnest([
            NOT keyed, keyed AND copies > 1, a.id_turma_disc IS NOT NULL AND m.id_aluno IS NULL,
            nota_obtida < 0, nota_obtida > valor_maximo, a.disciplina <> m.disciplina
        ])
    FROM (
        SELECT *, id_turma_disc IS NOT NULL AND prova IS NOT NULL AS keyed,
               count(*) OVER (PARTITION BY id_aluno, id_turma_disc, prova) AS copies
        FROM avaliacoes
    ) a
    LEFT JOIN materias m ON a.id_aluno = m.id_aluno AND a.id_turma_disc = m.id_turma_disc
    UNION ALL
    SELECT 'orphan_alert', NOT EXISTS (
        FROM materias m WHERE h.id_aluno = m.id_aluno AND h.id_turma_disc = m.id_turma_disc
    )
    FROM historico_alertas h
)
SELECT name AS check_name, count(check_name) AS checked, count(*) FILTER (fails) AS failing
FROM unnest([
    'no_code', 'no_assessments', 'null_key', 'repeated_key', 'orphan', 'negative_grade',
    'above_maximum', 'name_differs', 'orphan_alert'
]) checks(name)
LEFT JOIN verdicts ON name = check_name
GROUP BY name

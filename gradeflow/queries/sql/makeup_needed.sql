-- Tries all 101 grades.
WITH chances AS (
    SELECT *, row_number() OVER () AS chance
    FROM (SELECT *, unnest(['SUB1', 'SUB2']) AS makeup, unnest([1, 3]) AS exam FROM ({{scores}}))
    WHERE score < 6 AND grades[makeup] IS NULL AND (weights[exam] > 0 OR weights[exam + 1] > 0)
),
tries AS (
    SELECT chance, grade, round(list_sum(list_transform(counted, lambda own, i:
        if(makeups[i] = makeup, greatest(own, grade), own)::DECIMAL(20, 4) * weights[i]
    )), 2) AS result
    FROM (
        SELECT chance, counted, weights, makeups, makeup, unnest(range(101)) * 0.1 AS grade
        FROM chances
    )
)
SELECT
    id_aluno, cod_disc, disciplina, score::DOUBLE AS nota_final_ponderada, makeup, needed,
    score_with_ten
FROM chances
JOIN (
    SELECT
        chance, (min(grade) FILTER (result >= 6))::DOUBLE AS needed,
        arg_max(result, grade)::DOUBLE AS score_with_ten
    FROM tries
    GROUP BY chance
) USING (chance)

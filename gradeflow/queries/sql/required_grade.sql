WITH failing AS (
    SELECT *, list_sum(list_filter(weights, lambda weight, i:
        weight > 0 AND grades[labels[i]] IS NULL AND grades[makeups[i]] IS NULL
    ))::DECIMAL(18, 6) AS pending
    FROM ({{scores}})
    WHERE score < 6
)
SELECT
    id_aluno, cod_disc, disciplina, score::DOUBLE AS nota_final_ponderada,
    coalesce(pending, 0)::DOUBLE AS pending_weight,
    (6 - raw_score)::DOUBLE / pending::DOUBLE AS needed,
    CASE
        WHEN pending IS NULL THEN 'closed'
        WHEN raw_score + 10 * pending >= 6 THEN 'reachable'
        ELSE 'out_of_reach'
    END AS outlook
FROM failing

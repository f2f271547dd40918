WITH scheme AS (
    SELECT
        ['P1', 'P2', 'P3', 'P4', 'T1', 'T2', 'T3', 'T4'] AS labels,
        ['SUB1', 'SUB1', 'SUB2', 'SUB2'] AS makeups
)
{{scores_under_scheme}}

-- Divides in whole ten-thousandths, so that halves are rounded up exactly.
WITH units AS (
    SELECT *, (nota_obtida * 10000)::BIGINT AS got, nullif(valor_maximo * 10000, 0)::BIGINT AS top
    FROM avaliacoes
),
changed AS (
    SELECT * REPLACE (
        if(got BETWEEN 0 AND top, (got * 200000 + top) // (2 * top) * 0.0001, nota_obtida)
            ::DECIMAL(9, 4) AS nota_obtida
    )
    FROM units
)
FROM ({{impact_of_changes}})

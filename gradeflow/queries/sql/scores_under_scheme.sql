-- The report rows under `scheme`, whose lists of labels and make-ups follow the weight columns.
SELECT
    *,
    list_transform(labels, lambda label, i: greatest(
        coalesce(grades[label], 0), coalesce(grades[coalesce(makeups[i], label)], 0)
    )) AS counted,
    list_sum(list_transform(counted, lambda grade, i:
        grade::DECIMAL(20, 4) * coalesce(weights[i], 0)::DECIMAL(9, 6)
    ))::DECIMAL(30, 10) AS raw_score,
    round(raw_score, 2)::DECIMAL(18, 2) AS score
FROM (
    SELECT *, (SELECT labels FROM scheme) AS labels, (SELECT makeups FROM scheme) AS makeups
    FROM ({{course_grades}})
)
LEFT JOIN (SELECT cod_disc, [*COLUMNS('^peso_')] AS weights FROM pesos) USING (cod_disc)

WITH rescored AS (
    SELECT *, round(coalesce(list_sum(list_transform(labels, lambda label, i:
        if(
            makeups[i] IS NULL, grades[label], greatest(grades[label], 0)
        )::DECIMAL(20, 4) * weights[i]
    )), 0), 2)::DECIMAL(18, 2) AS unaided
    FROM ({{scores}})
)
SELECT
    cod_disc, count(*) AS report_rows, count(coalesce(grades['SUB1'], grades['SUB2'])) AS sat,
    count(*) FILTER (score > unaided) AS lifted,
    count(*) FILTER (score >= 6 AND unaided < 6) AS rescued,
    sum(score - unaided)::DOUBLE AS points_gained
FROM rescored
GROUP BY cod_disc

WITH items AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetched_on FROM ({{coerce_feed_items}})
),
texts AS (SELECT data_prova AS text FROM items)
SELECT
    id_turma_disc, prova, count(DISTINCT id_aluno) AS students, min(day) AS held_on,
    min(fetched_on) FILTER (nota_obtida IS NOT NULL) AS first_graded_on,
    if(held_on >= (SELECT min(fetched_on) FROM items), first_graded_on - held_on, NULL)::INTEGER
        AS delay_days
FROM items LEFT JOIN ({{readable_dates}}) ON text = data_prova
WHERE id_turma_disc IS NOT NULL AND prova IS NOT NULL
GROUP BY id_turma_disc, prova

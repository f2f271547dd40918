WITH items AS ({{coerce_feed_items}})
SELECT id_aluno, id_turma_disc, prova, max(nota_obtida) AS nota_obtida, last_load, last_seen_load
FROM ({{upsert_assessments}})
JOIN (SELECT id_aluno, id_turma_disc, max(load_id) AS last_load FROM items GROUP BY ALL)
    USING (id_aluno, id_turma_disc)
LEFT JOIN (
    SELECT id_aluno, id_turma_disc, prova, max(load_id) AS last_seen_load FROM items GROUP BY ALL
)
    USING (id_aluno, id_turma_disc, prova)
WHERE prova IS NOT NULL AND last_seen_load IS DISTINCT FROM last_load
GROUP BY ALL

FROM ({{coerce_feed_items}}) WHERE id_turma_disc IS NOT NULL AND prova IS NOT NULL

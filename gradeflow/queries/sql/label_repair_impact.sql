WITH changed AS (
    SELECT avaliacoes.* REPLACE (coalesce(likely_label, prova) AS prova)
    FROM avaliacoes LEFT JOIN ({{ignored_labels}}) USING (prova)
)
FROM ({{impact_of_changes}})

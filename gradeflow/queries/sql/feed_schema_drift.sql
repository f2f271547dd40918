SELECT 'feed_payloads' AS source_table, * FROM ({{document_paths}})
UNION ALL
SELECT 'feed_arrivals', * FROM (
    WITH feed_payloads AS (SELECT arrival_no AS payload_id, id_aluno, body FROM feed_arrivals)
    FROM ({{document_paths}})
)

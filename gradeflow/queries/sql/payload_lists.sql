-- Each payload with its verdict and its list of items. Of a repeated member the last counts.
WITH parsed AS (
    SELECT payload_id, id_aluno, if(json_valid(body), body, 'null')::JSON AS document
    FROM feed_payloads
),
opened AS (
    SELECT *, (SELECT arg_max_null(value, id) FROM json_each(document) WHERE key = 'data') AS data
    FROM parsed
),
listed AS (
    SELECT *, coalesce(json_type(data), 'NULL') AS kind, json_extract(data, '$[*]') AS items
    FROM opened
)
SELECT
    payload_id, id_aluno, document, items,
    CASE
        WHEN json_type(document) <> 'OBJECT' OR kind NOT IN ('NULL', 'ARRAY') THEN 'malformed'
        WHEN NOT list_has_all(['OBJECT'], json_type(data, '$[*]')) THEN 'malformed'
        WHEN len(items) > 0 THEN 'ok'
        ELSE 'empty'
    END AS verdict
FROM listed

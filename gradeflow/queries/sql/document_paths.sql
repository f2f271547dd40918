-- Each path and JSON type in the well-formed payloads.
WITH RECURSIVE usable AS (FROM ({{payload_lists}}) WHERE verdict <> 'malformed'),
nodes AS (
    SELECT payload_id, '$' AS route, document AS node FROM usable
    UNION ALL
    SELECT payload_id, route || if(json_type(node) = 'ARRAY', '[]', '.' || key), value
    FROM nodes, (SELECT key, arg_max_null(value, id) AS value FROM json_each(node) GROUP BY key)
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
),
members AS (
    SELECT unnest([
        'IDTURMADISC', 'CODDISC', 'DISCIPLINA', 'CODTURMA', 'SITUACAO', 'CODPROVA', 'PROVA',
        'ETAPA', 'VALOR', 'NOTA', 'DTPROVA'
    ]) AS member
),
found AS (
    SELECT payload_id, route AS path, CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type
    FROM nodes
    UNION ALL
    SELECT payload_id, '$.data[].' || member, 'absent'
    FROM (SELECT payload_id, json_keys(unnest(items)) AS names FROM usable), members
    WHERE NOT list_contains(names, member)
)
SELECT
    path, json_type, count(*) AS occurrences, count(DISTINCT payload_id) AS documents,
    min(payload_id) AS first_document,
    path IN ('$', '$.data', '$.data[]')
        OR path IN (SELECT '$.data[].' || member FROM members) AS expected
FROM found
GROUP BY path, json_type

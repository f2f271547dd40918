WITH writes AS (SELECT *, [load_id, pos] AS arrival FROM ({{coerce_feed_items}}))
{{assessments_after_writes}}

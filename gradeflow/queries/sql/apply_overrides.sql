WITH writes AS (SELECT *, line_no AS arrival FROM ({{typed_overrides}}))
{{assessments_after_writes}}

WITH changed AS ({{apply_overrides}})
FROM ({{impact_of_changes}})

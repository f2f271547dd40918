WITH texts AS (SELECT unnest([*COLUMNS('^peso_')]) AS text FROM pesos_csv),
numbers AS (SELECT map(list(text), list(weight)) AS value_of FROM ({{readable_numbers}}))
SELECT
    if(cod_disc IN ({{missing_markers}}), NULL, cod_disc) AS cod_disc,
    (SELECT value_of FROM numbers)[COLUMNS('^peso_.*')] AS '\0'
FROM pesos_csv

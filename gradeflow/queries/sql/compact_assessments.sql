SELECT *, count(*) AS copies FROM avaliacoes GROUP BY ALL

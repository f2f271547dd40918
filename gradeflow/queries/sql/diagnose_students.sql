SELECT
    id_aluno, prompt,
    if(digit IN ('0', '3'), NULL, sha256(prompt)) AS diagnosis,
    CASE WHEN digit IN ('0', '1') THEN 3 WHEN digit = '2' THEN 2 ELSE 1 END AS attempts,
    CASE digit WHEN '0' THEN '503 unavailable' WHEN '3' THEN '429 quota' END AS error
FROM (SELECT *, left(sha256(prompt), 1) AS digit FROM ({{build_prompts}}))

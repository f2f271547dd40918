SELECT
    id_aluno, sha256(prompt) AS diagnosis, if(error IS NULL, 1, 2) AS finished_in,
    attempts + if(error IS NULL, 0, 1) AS total_attempts
FROM ({{diagnose_students}})

-- Each course's score in `earlier` and in `later`.
SELECT e.id_aluno, e.cod_disc, e.disciplina, e.score AS was, l.score AS becomes
FROM earlier e
JOIN later l ON e.id_aluno = l.id_aluno AND e.cod_disc = l.cod_disc
    AND e.disciplina IS NOT DISTINCT FROM l.disciplina

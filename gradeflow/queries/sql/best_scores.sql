SELECT id_aluno, cod_disc, disciplina, max(score) AS score FROM ({{scores}}) GROUP BY ALL

SELECT
    id_aluno, cod_disc, disciplina, sections,
    grades['P1'] AS p1, grades['P2'] AS p2, grades['P3'] AS p3, grades['P4'] AS p4,
    grades['T1'] AS t1, grades['T2'] AS t2, grades['T3'] AS t3, grades['T4'] AS t4,
    grades['SUB1'] AS sub1, grades['SUB2'] AS sub2
FROM ({{course_grades}})

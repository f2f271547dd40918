SELECT id_aluno, concat_ws(
    chr(10),
    'You are a study adviser. Review these results:',
    table_text,
    'Write an overview, a risk analysis against the pass mark 6.0, and an action plan.'
) AS prompt
FROM ({{render_student_tables}})

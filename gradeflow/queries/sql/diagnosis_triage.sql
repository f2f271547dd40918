SELECT
    id_aluno, total_gap AS points_missing,
    (
        (row_number() OVER (ORDER BY total_gap DESC, id_aluno) - 1) // ((count(*) OVER () + 2) // 3) + 1
    )::INTEGER AS answered_in,
    sha256(prompt) AS diagnosis
FROM ({{build_prompts}}) JOIN ({{student_summary}}) USING (id_aluno)

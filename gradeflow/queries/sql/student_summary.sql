SELECT
    id_aluno, count(*) AS courses, count(*) FILTER (score >= 6) AS passed,
    count(*) FILTER (score < 6) AS at_risk, avg(score)::DOUBLE AS mean_score,
    sum(greatest(6 - score, 0))::DOUBLE AS total_gap,
    greatest(6 - min(score), 0)::DOUBLE AS largest_gap
FROM ({{scores}})
GROUP BY id_aluno

WITH RECURSIVE names AS (
    SELECT DISTINCT cod_disc, nullif(translate(trim(disciplina, ' '), {{ascii_cases}}), '') AS name
    FROM materias
    WHERE cod_disc <> ''
),
reached(cod_disc, relative) AS (
    SELECT cod_disc, cod_disc FROM names
    UNION
    SELECT reached.cod_disc, other.cod_disc
    FROM reached JOIN names own ON own.cod_disc = relative JOIN names other USING (name)
),
families AS (
    SELECT cod_disc, min(relative) AS family, count(*) AS family_codes FROM reached GROUP BY ALL
)
SELECT *
FROM families
JOIN (
    SELECT family, count(DISTINCT id_aluno) AS family_students
    FROM materias JOIN families USING (cod_disc)
    GROUP BY family
) USING (family)

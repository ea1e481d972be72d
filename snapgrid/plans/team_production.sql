-- Each fact shared equally among the same-month staff lines of its facility and occupation.
WITH facts AS (
    SELECT DISTINCT ON (cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, ''),
                        CASE WHEN cod_cbo IS NULL THEN source_file END, CASE WHEN cod_cbo IS NULL THEN line_no END) *
    FROM production_extract
    ORDER BY cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, ''),
             CASE WHEN cod_cbo IS NULL THEN source_file END, CASE WHEN cod_cbo IS NULL THEN line_no END, source_file, line_no
),
people AS (
    SELECT DISTINCT ON (cod_cnes, cod_cbo, cns, competencia) cod_cnes, cod_cbo, cns, competencia, coalesce(equipe_ine, '') AS equipe_ine
    FROM staff_links ORDER BY cod_cnes, cod_cbo, cns, competencia, source_file, line_no
),
shared AS (
    SELECT f.cod_cnes, f.competencia, coalesce(p.equipe_ine, '') AS equipe_ine, f.source_file, f.line_no,
           f.qtd_apresentada / count(*) OVER one AS apresentada, f.qtd_aprovada / count(*) OVER one AS aprovada
    FROM facts f
    LEFT JOIN people p ON p.cod_cnes = f.cod_cnes AND p.competencia = f.competencia AND p.cod_cbo = f.cod_cbo
    WINDOW one AS (PARTITION BY f.source_file, f.line_no)
),
shares AS (
    SELECT cod_cnes, competencia, equipe_ine, count(DISTINCT (source_file, line_no)) AS facts,
           sum(apresentada) AS apresentada, sum(aprovada) AS aprovada
    FROM shared GROUP BY ALL
),
teams AS (SELECT cod_cnes, competencia, equipe_ine, count(DISTINCT cns) AS members FROM people GROUP BY ALL)
SELECT cod_cnes, competencia, equipe_ine, coalesce(members, 0) AS members, coalesce(facts, 0) AS facts,
       coalesce(apresentada, 0)::DOUBLE AS qtd_apresentada, coalesce(aprovada, 0)::DOUBLE AS qtd_aprovada
FROM teams FULL JOIN shares USING (cod_cnes, competencia, equipe_ine)

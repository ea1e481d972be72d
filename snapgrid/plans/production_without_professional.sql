-- Production of occupations that nobody held at the facility in that month.
WITH facts AS (
    SELECT DISTINCT ON (cod_cnes, competencia, cod_proced, cod_cbo, sit) *
    FROM (SELECT *, coalesce(situacao, '') AS sit FROM production_extract WHERE cod_cbo IS NOT NULL)
    ORDER BY cod_cnes, competencia, cod_proced, cod_cbo, sit, source_file, line_no
)
SELECT cod_cnes, competencia, cod_cbo, count(*) AS facts, count(*) FILTER (sit <> '') AS rejected_facts,
       sum(qtd_apresentada)::BIGINT AS qtd_apresentada_total, sum(qtd_aprovada)::BIGINT AS qtd_aprovada_total,
       EXISTS (SELECT 1 FROM staff_links s WHERE s.cod_cnes = f.cod_cnes AND s.competencia = f.competencia) AS has_staff_lines,
       (SELECT max(s.competencia) FROM staff_links s
        WHERE s.cod_cnes = f.cod_cnes AND s.cod_cbo = f.cod_cbo AND s.competencia < f.competencia) AS last_staffed
FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM staff_links s
                  WHERE s.cod_cnes = f.cod_cnes AND s.cod_cbo = f.cod_cbo AND s.competencia = f.competencia)
GROUP BY cod_cnes, competencia, cod_cbo

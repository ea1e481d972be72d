-- Production pairs without a rule.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM production_extract
),
ranked AS (
    SELECT * REPLACE (coalesce(situacao, '') AS situacao),
           row_number() OVER (
               PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, ''),
                   CASE WHEN cod_cnes IS NULL OR competencia IS NULL OR cod_proced IS NULL
                             OR cod_cbo IS NULL THEN source_file END,
                   CASE WHEN cod_cnes IS NULL OR competencia IS NULL OR cod_proced IS NULL
                             OR cod_cbo IS NULL THEN line_no END
               ORDER BY source_file, line_no) AS rn
    FROM lines
),
facts AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
SELECT cod_proced, cod_cbo, count(*) AS facts,
       count(*) FILTER (WHERE situacao <> '') AS rejected_facts,
       sum(qtd_apresentada)::BIGINT AS qtd_apresentada_total,
       sum(qtd_aprovada)::BIGINT AS qtd_aprovada_total,
       count(DISTINCT cod_cnes) AS facilities,
       min(competencia) AS first_month, max(competencia) AS last_month
FROM facts f
WHERE cod_cbo IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM care_rules r WHERE r.cod_proced = f.cod_proced AND r.cod_cbo = f.cod_cbo)
GROUP BY cod_proced, cod_cbo

-- Facility-month production summary.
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
SELECT cod_cnes, competencia, count(*) AS facts,
       count(*) FILTER (WHERE situacao <> '') AS rejected_facts,
       count(DISTINCT cod_proced) AS procedures,
       sum(qtd_apresentada)::BIGINT AS qtd_apresentada_total,
       sum(qtd_aprovada)::BIGINT AS qtd_aprovada_total,
       sum(val_apresentado)::DECIMAL(22,2) AS val_apresentado_total,
       sum(val_aprovado)::DECIMAL(22,2) AS val_aprovado_total
FROM facts GROUP BY cod_cnes, competencia

-- Share of approved quantity covered by explicit rules.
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
facts AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
flagged AS (
    SELECT f.*, EXISTS (SELECT 1 FROM care_rules r WHERE r.cod_proced = f.cod_proced AND r.cod_cbo = f.cod_cbo) AS covered
    FROM facts f
)
SELECT cod_cnes, year(competencia)::INTEGER AS year,
       sum(qtd_aprovada)::BIGINT AS qtd_aprovada_total,
       coalesce(sum(qtd_aprovada) FILTER (WHERE covered), 0)::BIGINT AS qtd_aprovada_covered,
       CASE WHEN sum(qtd_aprovada) <> 0
            THEN coalesce(sum(qtd_aprovada) FILTER (WHERE covered), 0)::DOUBLE / sum(qtd_aprovada) END AS covered_share
FROM flagged GROUP BY cod_cnes, year(competencia)

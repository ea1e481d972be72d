-- Monthly share of production without a rule.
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
    SELECT f.*, NOT EXISTS (SELECT 1 FROM care_rules r
                            WHERE r.cod_proced = f.cod_proced AND r.cod_cbo = f.cod_cbo) AS unmapped
    FROM facts f
)
SELECT competencia, count(*) AS facts, count(*) FILTER (WHERE unmapped) AS unmapped_facts,
       (count(*) FILTER (WHERE unmapped))::DOUBLE / count(*) AS unmapped_share,
       CASE WHEN sum(qtd_apresentada) <> 0
            THEN coalesce(sum(qtd_apresentada) FILTER (WHERE unmapped), 0)::DOUBLE / sum(qtd_apresentada) END AS qtd_share
FROM flagged GROUP BY competencia

-- Production in months of a deactivated registry record.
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
snap AS (SELECT DISTINCT ON (cod_cnes, competencia) cod_cnes, competencia, status FROM facility_snapshots)
SELECT f.cod_cnes, f.competencia, any_value(s.competencia) AS snapshot_month, count(*) AS facts,
       sum(f.qtd_apresentada)::BIGINT AS qtd_apresentada_total,
       sum(f.qtd_aprovada)::BIGINT AS qtd_aprovada_total
FROM facts f ASOF JOIN snap s ON f.cod_cnes = s.cod_cnes AND f.competencia >= s.competencia
WHERE upper(trim(s.status)) = 'DESATIVADO'
GROUP BY f.cod_cnes, f.competencia

-- Facility-month rejection rate and change.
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
monthly AS (
    SELECT cod_cnes, competencia,
           CASE WHEN sum(qtd_apresentada) <> 0
                THEN coalesce(sum(qtd_apresentada - qtd_aprovada) FILTER (WHERE situacao <> ''), 0)::DOUBLE
                     / sum(qtd_apresentada) END AS rate
    FROM facts GROUP BY cod_cnes, competencia
)
SELECT cod_cnes, competencia, rate,
       lag(rate) OVER (PARTITION BY cod_cnes ORDER BY competencia) AS prev_rate,
       rate - lag(rate) OVER (PARTITION BY cod_cnes ORDER BY competencia) AS delta
FROM monthly

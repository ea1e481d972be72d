-- Three-calendar-month moving average of approved quantity.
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
monthly AS (SELECT cod_cnes, competencia, sum(qtd_aprovada)::BIGINT AS qtd_aprovada_month
            FROM facts GROUP BY cod_cnes, competencia)
SELECT m.cod_cnes, m.competencia, m.qtd_aprovada_month,
       (SELECT sum(p.qtd_aprovada_month) FROM monthly p
        WHERE p.cod_cnes = m.cod_cnes AND p.competencia <= m.competencia
          AND p.competencia >= m.competencia - INTERVAL 2 MONTH)::DOUBLE / 3 AS avg_3m
FROM monthly m

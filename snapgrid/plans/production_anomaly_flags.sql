-- Facility months far from their own recent median.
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
monthly AS (SELECT cod_cnes, competencia, sum(qtd_aprovada)::BIGINT AS x FROM facts GROUP BY cod_cnes, competencia),
base AS (
    SELECT m.cod_cnes, m.competencia, any_value(m.x) AS x, count(b.x) AS n, median(b.x) AS med
    FROM monthly m JOIN monthly b ON b.cod_cnes = m.cod_cnes
        AND b.competencia < m.competencia AND b.competencia >= m.competencia - INTERVAL 12 MONTH
    GROUP BY m.cod_cnes, m.competencia
),
mads AS (
    SELECT s.cod_cnes, s.competencia, any_value(s.x) AS x, any_value(s.med) AS med,
           median(abs(b.x - s.med)) AS mad
    FROM base s JOIN monthly b ON b.cod_cnes = s.cod_cnes
        AND b.competencia < s.competencia AND b.competencia >= s.competencia - INTERVAL 12 MONTH
    WHERE s.n >= 6
    GROUP BY s.cod_cnes, s.competencia
)
SELECT cod_cnes, competencia, x AS qtd_aprovada_month, med::DOUBLE AS baseline_median, mad::DOUBLE AS mad,
       abs(x - med) > 3 * greatest(mad, 1) AS is_anomaly
FROM mads

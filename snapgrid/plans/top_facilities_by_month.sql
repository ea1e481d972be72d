-- Top five facilities per month by approved quantity.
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
per_fac AS (
    SELECT competencia, cod_cnes, sum(qtd_aprovada)::BIGINT AS qtd_aprovada_total
    FROM facts GROUP BY competencia, cod_cnes
),
ranked_f AS (
    SELECT *, row_number() OVER (PARTITION BY competencia ORDER BY qtd_aprovada_total DESC, cod_cnes) AS r
    FROM per_fac
),
latest AS (
    SELECT DISTINCT ON (cod_cnes) cod_cnes, nome_fantasia FROM facility_snapshots
    ORDER BY cod_cnes, competencia DESC
)
SELECT competencia, r::INTEGER AS rank_in_month, f.cod_cnes,
       CASE WHEN l.cod_cnes IS NOT NULL THEN coalesce(s.nome_curto, l.nome_fantasia) END AS nome_exibicao,
       qtd_aprovada_total
FROM ranked_f f LEFT JOIN latest l USING (cod_cnes)
LEFT JOIN facility_short_names s ON s.cod_cnes = f.cod_cnes
WHERE r <= 5

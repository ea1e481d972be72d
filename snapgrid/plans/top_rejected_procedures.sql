-- Top ten procedures per month by rejected quantity.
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
per_proc AS (
    SELECT competencia, cod_proced, sum(qtd_apresentada - qtd_aprovada)::BIGINT AS qtd_rejeitada
    FROM facts WHERE situacao <> '' GROUP BY competencia, cod_proced
),
ranked_p AS (
    SELECT *, row_number() OVER (PARTITION BY competencia ORDER BY qtd_rejeitada DESC, cod_proced) AS r
    FROM per_proc WHERE qtd_rejeitada > 0
)
SELECT competencia, r::INTEGER AS rank_in_month, p.cod_proced, c.descricao, qtd_rejeitada
FROM ranked_p p LEFT JOIN procedure_catalog c USING (cod_proced)
WHERE r <= 10

-- Rejections per month and cap class.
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
month_claimed AS (SELECT competencia, sum(qtd_apresentada) AS claimed FROM facts GROUP BY competencia),
classed AS (
    SELECT *, CASE WHEN contains(situacao, 'TETO FÍSICO') THEN 'fisico'
                   WHEN contains(situacao, 'TETO FINANCEIRO') THEN 'financeiro'
                   ELSE 'outro' END AS cap_class
    FROM facts WHERE situacao <> ''
)
SELECT c.competencia, c.cap_class, count(*) AS facts,
       sum(qtd_apresentada - qtd_aprovada)::BIGINT AS qtd_rejeitada,
       sum(CASE WHEN val_apresentado IS NOT NULL AND val_aprovado IS NOT NULL
                THEN val_apresentado - val_aprovado END)::DECIMAL(22,2) AS val_rejeitado,
       CASE WHEN any_value(m.claimed) <> 0
            THEN sum(qtd_apresentada - qtd_aprovada)::DOUBLE / any_value(m.claimed) END AS share
FROM classed c JOIN month_claimed m USING (competencia)
GROUP BY c.competencia, c.cap_class

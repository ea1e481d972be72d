-- Stored facts with ids by position in key order.
WITH stored AS (
WITH p AS (
    SELECT source_file, line_no, competencia, qtd_apresentada, qtd_aprovada, val_apresentado, val_aprovado,
           nullif(cod_cnes, '') AS cod_cnes, nullif(cod_proced, '') AS cod_proced, nullif(cod_cbo, '') AS cod_cbo, coalesce(situacao, '') AS situacao
    FROM production_extract
),
named AS (SELECT DISTINCT cod_cnes, competencia FROM facility_snapshots WHERE nullif(nome_fantasia, '') IS NOT NULL),
valid AS (
    SELECT * FROM p
    WHERE cod_cnes IS NOT NULL AND competencia IS NOT NULL AND cod_proced IS NOT NULL AND cod_cbo IS NOT NULL
      AND qtd_apresentada IS NOT NULL AND qtd_aprovada IS NOT NULL
      AND cod_proced IN (SELECT nullif(cod_proced, '') FROM procedure_catalog)
      AND cod_cbo IN (SELECT nullif(cod_cbo, '') FROM occupation_catalog)
      AND EXISTS (SELECT 1 FROM named n WHERE n.cod_cnes = p.cod_cnes AND n.competencia = p.competencia)
)
SELECT DISTINCT ON (cod_cnes, cod_proced, cod_cbo, competencia, situacao)
       cod_cnes, competencia, cod_proced, cod_cbo, qtd_apresentada, qtd_aprovada, val_apresentado,
       val_aprovado, situacao, situacao <> '' AS is_glosada
FROM valid ORDER BY cod_cnes, cod_proced, cod_cbo, competencia, situacao, source_file, line_no
)
SELECT row_number() OVER (ORDER BY competencia, cod_cnes, cod_proced, cod_cbo, situacao) AS id,
       cod_cnes, competencia, cod_proced, cod_cbo, situacao
FROM stored

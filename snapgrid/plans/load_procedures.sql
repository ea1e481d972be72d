-- Procedure table after a first load.
SELECT DISTINCT ON (cod_proced) cod_proced, descricao
FROM (SELECT nullif(cod_proced, '') AS cod_proced, nullif(descricao, '') AS descricao FROM procedure_catalog)
WHERE cod_proced IS NOT NULL AND descricao IS NOT NULL ORDER BY cod_proced, descricao

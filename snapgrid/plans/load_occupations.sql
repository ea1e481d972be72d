-- Occupation table after a first load.
SELECT DISTINCT ON (cod_cbo) cod_cbo, descricao
FROM (SELECT nullif(cod_cbo, '') AS cod_cbo, nullif(descricao, '') AS descricao FROM occupation_catalog)
WHERE cod_cbo IS NOT NULL AND descricao IS NOT NULL ORDER BY cod_cbo, descricao

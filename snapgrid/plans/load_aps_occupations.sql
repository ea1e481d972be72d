-- Primary-care list after a first load.
SELECT DISTINCT ON (cod_cbo) cod_cbo, descricao
FROM (SELECT nullif(cod_cbo, '') AS cod_cbo, nullif(descricao, '') AS descricao FROM aps_occupation_list)
WHERE cod_cbo IN (SELECT nullif(cod_cbo, '') FROM occupation_catalog) ORDER BY cod_cbo, descricao

-- Short-name table after a first load.
SELECT DISTINCT ON (cod_cnes) cod_cnes, nome_curto, nome_oficial
FROM (SELECT nullif(cod_cnes, '') AS cod_cnes, nullif(nome_curto, '') AS nome_curto, nullif(nome_oficial, '') AS nome_oficial FROM facility_short_names)
WHERE cod_cnes IS NOT NULL AND nome_curto IS NOT NULL ORDER BY cod_cnes, nome_curto, nome_oficial

-- Facility snapshot table after a first load.
SELECT DISTINCT ON (cod_cnes, competencia) cod_cnes, competencia, nome_fantasia, cnpj, tipo_estabelecimento,
       nivel_atencao, status, telefone, diretor, location
FROM (SELECT nullif(cod_cnes, '') AS cod_cnes, nullif(nome_fantasia, '') AS nome_fantasia, nullif(cnpj, '') AS cnpj, nullif(tipo_estabelecimento, '') AS tipo_estabelecimento, nullif(nivel_atencao, '') AS nivel_atencao, nullif(status, '') AS status, nullif(telefone, '') AS telefone, nullif(diretor, '') AS diretor, nullif(location, '') AS location, competencia FROM facility_snapshots)
WHERE cod_cnes IS NOT NULL AND competencia IS NOT NULL AND nome_fantasia IS NOT NULL
ORDER BY cod_cnes, competencia, nome_fantasia, cnpj, tipo_estabelecimento, nivel_atencao, status, telefone, diretor, location

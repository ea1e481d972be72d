-- One cleaned snapshot per facility and month.
WITH cleaned AS (
    SELECT nullif(cod_cnes, '') AS cod_cnes, date_trunc('month', competencia)::DATE AS m, competencia AS day,
           nullif(nome_fantasia, '') AS nome_fantasia,
           nullif(cnpj, '') AS cnpj,
           nullif(tipo_estabelecimento, '') AS tipo_estabelecimento,
           nullif(nivel_atencao, '') AS nivel_atencao,
           nullif(status, '') AS status,
           nullif(telefone, '') AS telefone,
           nullif(diretor, '') AS diretor,
           nullif(location, '') AS location
    FROM facility_snapshots
)
SELECT DISTINCT ON (cod_cnes, m) cod_cnes, m AS competencia, nome_fantasia, cnpj, tipo_estabelecimento, nivel_atencao, status, telefone, diretor, location
FROM cleaned ORDER BY cod_cnes, m, day

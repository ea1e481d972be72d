-- Lines sent in a later month's batch file.
WITH dated AS (
    SELECT *, strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d')::DATE AS batch
    FROM production_extract
)
SELECT source_file, competencia, count(*) AS lines, count(DISTINCT cod_cnes) AS facilities,
       sum(qtd_apresentada)::BIGINT AS qtd_apresentada_total,
       ((year(any_value(batch)) - year(competencia)) * 12 + month(any_value(batch)) - month(competencia))::INTEGER AS months_late
FROM dated WHERE competencia < batch
GROUP BY source_file, competencia

-- Which tables cover each facility month.
WITH pairs AS (
    SELECT cod_cnes, competencia, 1 AS s, 0 AS st, 0 AS p FROM facility_snapshots
    UNION ALL SELECT cod_cnes, competencia, 0, 1, 0 FROM staff_links
    UNION ALL SELECT cod_cnes, competencia, 0, 0, 1 FROM production_extract
)
SELECT cod_cnes, competencia, sum(s) > 0 AS has_snapshot, sum(st) > 0 AS has_staff,
       sum(p) > 0 AS has_production, sum(st)::BIGINT AS staff_lines, sum(p)::BIGINT AS production_lines
FROM pairs GROUP BY cod_cnes, competencia

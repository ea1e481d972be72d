-- Runs of missing registry months per facility.
WITH months AS (
    SELECT DISTINCT cod_cnes, date_trunc('month', competencia)::DATE AS m FROM facility_snapshots
),
nexts AS (SELECT cod_cnes, m, lead(m) OVER (PARTITION BY cod_cnes ORDER BY m) AS nm FROM months)
SELECT cod_cnes, (m + INTERVAL 1 MONTH)::DATE AS gap_start, (nm - INTERVAL 1 MONTH)::DATE AS gap_end,
       ((year(nm) - year(m)) * 12 + month(nm) - month(m) - 1)::INTEGER AS months_missing
FROM nexts WHERE nm IS NOT NULL AND nm > (m + INTERVAL 1 MONTH)::DATE

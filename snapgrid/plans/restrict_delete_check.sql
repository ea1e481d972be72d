-- Parent keys still referred to by other rows.
WITH occ_refs AS (
    SELECT cod_cbo AS k FROM care_rules UNION ALL SELECT cod_cbo FROM aps_occupation_list
    UNION ALL SELECT cod_cbo FROM staff_links UNION ALL SELECT cod_cbo FROM production_extract
),
proc_refs AS (SELECT cod_proced AS k FROM care_rules UNION ALL SELECT cod_proced FROM production_extract),
fac_refs AS (
    SELECT cod_cnes, competencia FROM staff_links UNION ALL SELECT cod_cnes, competencia FROM production_extract
),
occ AS (SELECT DISTINCT cod_cbo FROM occupation_catalog),
proc AS (SELECT DISTINCT cod_proced FROM procedure_catalog),
fac AS (SELECT DISTINCT cod_cnes, competencia FROM facility_snapshots)
SELECT 'occupation' AS parent, o.cod_cbo AS parent_key,
       (SELECT count(*) FROM occ_refs r WHERE r.k = o.cod_cbo) AS referencing_rows,
       (SELECT count(*) FROM occ_refs r WHERE r.k = o.cod_cbo) = 0 AS deletable
FROM occ o
UNION ALL
SELECT 'procedure', p.cod_proced, (SELECT count(*) FROM proc_refs r WHERE r.k = p.cod_proced),
       (SELECT count(*) FROM proc_refs r WHERE r.k = p.cod_proced) = 0
FROM proc p
UNION ALL
SELECT 'facility', f.cod_cnes || '|' || strftime(f.competencia, '%Y-%m-%d'),
       (SELECT count(*) FROM fac_refs r WHERE r.cod_cnes = f.cod_cnes AND r.competencia = f.competencia),
       (SELECT count(*) FROM fac_refs r WHERE r.cod_cnes = f.cod_cnes AND r.competencia = f.competencia) = 0
FROM fac f

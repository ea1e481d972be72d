-- Natural-key values seen on two or more lines.
SELECT 'occupation_catalog' AS table_name, cod_cbo AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM occupation_catalog t WHERE cod_cbo IS NOT NULL
GROUP BY key_value HAVING count(*) >= 2
UNION ALL
SELECT 'procedure_catalog' AS table_name, cod_proced AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM procedure_catalog t WHERE cod_proced IS NOT NULL
GROUP BY key_value HAVING count(*) >= 2
UNION ALL
SELECT 'facility_short_names' AS table_name, cod_cnes AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM facility_short_names t WHERE cod_cnes IS NOT NULL
GROUP BY key_value HAVING count(*) >= 2
UNION ALL
SELECT 'aps_occupation_list' AS table_name, cod_cbo AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM aps_occupation_list t WHERE cod_cbo IS NOT NULL
GROUP BY key_value HAVING count(*) >= 2
UNION ALL
SELECT 'care_rules' AS table_name, cod_proced || '|' || cod_cbo AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM care_rules t WHERE cod_proced IS NOT NULL AND cod_cbo IS NOT NULL
GROUP BY key_value HAVING count(*) >= 2
UNION ALL
SELECT 'facility_snapshots' AS table_name, cod_cnes || '|' || strftime(competencia, '%Y-%m-%d') AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM facility_snapshots t WHERE cod_cnes IS NOT NULL AND competencia IS NOT NULL
GROUP BY key_value HAVING count(*) >= 2
UNION ALL
SELECT 'staff_links' AS table_name, cod_cnes || '|' || cod_cbo || '|' || cns || '|' || strftime(competencia, '%Y-%m-%d') AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM staff_links t WHERE cod_cnes IS NOT NULL AND cod_cbo IS NOT NULL AND cns IS NOT NULL AND competencia IS NOT NULL
GROUP BY key_value HAVING count(*) >= 2
UNION ALL
SELECT 'production_extract' AS table_name, cod_cnes || '|' || cod_proced || '|' || cod_cbo || '|' || strftime(competencia, '%Y-%m-%d') || '|' || coalesce(situacao, '') AS key_value, count(*) AS occurrences,
       count(DISTINCT t) AS distinct_rows
FROM production_extract t WHERE cod_cnes IS NOT NULL AND cod_proced IS NOT NULL AND cod_cbo IS NOT NULL AND competencia IS NOT NULL
GROUP BY key_value HAVING count(*) >= 2

-- Per-file profile of production batches.
WITH stats AS (
    SELECT source_file, count(*) AS lines, count(*) - count(DISTINCT line_no) AS repeated_lines,
           count(DISTINCT competencia) AS months, count(DISTINCT cod_cnes) AS facilities,
           count(*) FILTER (WHERE situacao IS NULL) AS null_situacao,
           count(*) FILTER (WHERE situacao = '') AS empty_situacao,
           count(*) FILTER (WHERE regexp_full_match(situacao, ' +')) AS blank_situacao
    FROM production_extract GROUP BY source_file
),
per_key AS (
    SELECT source_file, count(DISTINCT line_no) AS n
    FROM production_extract
    WHERE cod_cnes IS NOT NULL AND competencia IS NOT NULL AND cod_proced IS NOT NULL AND cod_cbo IS NOT NULL
    GROUP BY source_file, cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, '')
),
keys AS (SELECT source_file, count(*) AS keys, count(*) FILTER (WHERE n >= 2) AS conflicting_keys
         FROM per_key GROUP BY source_file)
SELECT s.source_file, lines, repeated_lines, coalesce(keys, 0) AS keys,
       coalesce(conflicting_keys, 0) AS conflicting_keys, months, facilities,
       null_situacao, empty_situacao, blank_situacao
FROM stats s LEFT JOIN keys k USING (source_file)

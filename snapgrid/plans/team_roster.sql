-- Team composition per facility and month.
WITH links AS (
    SELECT * REPLACE (
        TRY_CAST(nullif(regexp_extract(ch_ambulatorial_sus, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_ambulatorial_sus,
        TRY_CAST(nullif(regexp_extract(ch_hospitalar_sus, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_hospitalar_sus,
        TRY_CAST(nullif(regexp_extract(ch_outros, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_outros)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cod_cnes, competencia, equipe_ine, cns, cod_cbo ORDER BY source_file, line_no) AS rn
        FROM staff_links WHERE equipe_ine IS NOT NULL
    ) WHERE rn = 1
)
SELECT cod_cnes, competencia, equipe_ine,
       arg_min_null(equipe_nome, source_file || chr(1) || lpad(line_no::VARCHAR, 20, '0')) AS equipe_nome,
       arg_min_null(equipe_tipo, source_file || chr(1) || lpad(line_no::VARCHAR, 20, '0')) AS equipe_tipo,
       count(DISTINCT cns) AS members, count(DISTINCT cod_cbo) AS occupations,
       coalesce(sum(ch_ambulatorial_sus), 0)::BIGINT AS hours_ambulatorial,
       coalesce(sum(ch_hospitalar_sus), 0)::BIGINT AS hours_hospitalar,
       coalesce(sum(ch_outros), 0)::BIGINT AS hours_outros
FROM links GROUP BY cod_cnes, competencia, equipe_ine

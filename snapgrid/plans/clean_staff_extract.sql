-- Typed staff extract, one row per key.
WITH firsts AS (
    SELECT DISTINCT ON (cod_cnes, cod_cbo, cns, competencia) *
    FROM staff_links ORDER BY cod_cnes, cod_cbo, cns, competencia, source_file, line_no
)
SELECT nullif(cod_cnes, '') AS cod_cnes, competencia, nullif(profissional_nome, '') AS profissional_nome,
       nullif(cns, '') AS cns, nullif(cod_cbo, '') AS cod_cbo,
       TRY_CAST(nullif(regexp_extract(nullif(ch_ambulatorial_sus, ''), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_ambulatorial_sus, TRY_CAST(nullif(regexp_extract(nullif(ch_hospitalar_sus, ''), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_hospitalar_sus, TRY_CAST(nullif(regexp_extract(nullif(ch_outros, ''), '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_outros,
       nullif(vinculo, '') AS vinculo, nullif(equipe_nome, '') AS equipe_nome,
       nullif(equipe_ine, '') AS equipe_ine, nullif(equipe_tipo, '') AS equipe_tipo
FROM firsts

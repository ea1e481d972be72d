-- Staff table after a first load.
WITH s AS (
    SELECT source_file, line_no, competencia,
           nullif(cod_cnes, '') AS cod_cnes, nullif(profissional_nome, '') AS profissional_nome, nullif(cns, '') AS cns, nullif(cod_cbo, '') AS cod_cbo, nullif(ch_ambulatorial_sus, '') AS ch_ambulatorial_sus, nullif(ch_hospitalar_sus, '') AS ch_hospitalar_sus, nullif(ch_outros, '') AS ch_outros, nullif(vinculo, '') AS vinculo, nullif(equipe_nome, '') AS equipe_nome, nullif(equipe_ine, '') AS equipe_ine, nullif(equipe_tipo, '') AS equipe_tipo
    FROM staff_links
),
named AS (SELECT DISTINCT cod_cnes, competencia FROM facility_snapshots WHERE nullif(nome_fantasia, '') IS NOT NULL),
valid AS (
    SELECT * FROM s
    WHERE cod_cnes IS NOT NULL AND competencia IS NOT NULL AND profissional_nome IS NOT NULL
      AND cns IS NOT NULL AND cod_cbo IS NOT NULL
      AND (ch_ambulatorial_sus IS NULL OR TRY_CAST(nullif(regexp_extract(ch_ambulatorial_sus, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) IS NOT NULL)
      AND (ch_hospitalar_sus IS NULL OR TRY_CAST(nullif(regexp_extract(ch_hospitalar_sus, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) IS NOT NULL)
      AND (ch_outros IS NULL OR TRY_CAST(nullif(regexp_extract(ch_outros, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) IS NOT NULL)
      AND cod_cbo IN (SELECT nullif(cod_cbo, '') FROM occupation_catalog)
      AND EXISTS (SELECT 1 FROM named n WHERE n.cod_cnes = s.cod_cnes AND n.competencia = s.competencia)
)
SELECT DISTINCT ON (cod_cnes, cod_cbo, cns, competencia)
       cod_cnes, competencia, profissional_nome, cns, cod_cbo,
       TRY_CAST(nullif(regexp_extract(ch_ambulatorial_sus, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_ambulatorial_sus, TRY_CAST(nullif(regexp_extract(ch_hospitalar_sus, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_hospitalar_sus,
       TRY_CAST(nullif(regexp_extract(ch_outros, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_outros, vinculo, equipe_nome, equipe_ine, equipe_tipo
FROM valid ORDER BY cod_cnes, cod_cbo, cns, competencia, source_file, line_no

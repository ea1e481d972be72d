-- Staff links with as-of facility attributes.
WITH staff_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cod_cnes, cod_cbo, cns, competencia ORDER BY source_file, line_no) AS srn
        FROM staff_links
    ) WHERE srn = 1
),
staff AS (
    SELECT * REPLACE (
        TRY_CAST(nullif(regexp_extract(ch_ambulatorial_sus, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_ambulatorial_sus,
        TRY_CAST(nullif(regexp_extract(ch_hospitalar_sus, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_hospitalar_sus,
        TRY_CAST(nullif(regexp_extract(ch_outros, '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER) AS ch_outros)
    FROM staff_lines
),
snap AS (SELECT DISTINCT ON (cod_cnes, competencia) cod_cnes, competencia, tipo_estabelecimento,
                nivel_atencao, status FROM facility_snapshots)
SELECT s.cod_cnes, s.competencia, s.cod_cbo, s.cns, f.competencia AS snapshot_month,
       f.tipo_estabelecimento, f.nivel_atencao, f.status
FROM staff s ASOF JOIN snap f ON s.cod_cnes = f.cod_cnes AND s.competencia >= f.competencia

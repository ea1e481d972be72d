-- Professionals at two or more facilities in one month.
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
)
SELECT cns, competencia, count(DISTINCT cod_cnes) AS facilities, count(*) AS links,
       sum(coalesce(ch_ambulatorial_sus, 0) + coalesce(ch_hospitalar_sus, 0) + coalesce(ch_outros, 0))::BIGINT AS hours_total,
       count(DISTINCT profissional_nome) AS names
FROM staff GROUP BY cns, competencia HAVING count(DISTINCT cod_cnes) >= 2

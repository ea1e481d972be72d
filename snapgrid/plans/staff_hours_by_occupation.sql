-- Head count and hours per occupation and month.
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
SELECT s.cod_cbo, competencia, any_value(o.descricao) AS descricao,
       count(DISTINCT cns) AS professionals, count(*) AS links,
       coalesce(sum(ch_ambulatorial_sus), 0)::BIGINT AS hours_ambulatorial,
       coalesce(sum(ch_hospitalar_sus), 0)::BIGINT AS hours_hospitalar,
       coalesce(sum(ch_outros), 0)::BIGINT AS hours_outros
FROM staff s LEFT JOIN occupation_catalog o ON o.cod_cbo = s.cod_cbo
GROUP BY s.cod_cbo, competencia

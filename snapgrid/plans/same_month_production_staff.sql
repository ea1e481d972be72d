-- Facility-month production with same-month staff.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM production_extract
),
ranked AS (
    SELECT * REPLACE (coalesce(situacao, '') AS situacao),
           row_number() OVER (
               PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, ''),
                   CASE WHEN cod_cnes IS NULL OR competencia IS NULL OR cod_proced IS NULL
                             OR cod_cbo IS NULL THEN source_file END,
                   CASE WHEN cod_cnes IS NULL OR competencia IS NULL OR cod_proced IS NULL
                             OR cod_cbo IS NULL THEN line_no END
               ORDER BY source_file, line_no) AS rn
    FROM lines
),
facts AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
staff_lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cod_cnes, cod_cbo, cns, competencia,
                CASE WHEN cod_cnes IS NULL OR cod_cbo IS NULL OR cns IS NULL OR competencia IS NULL
                     THEN source_file END,
                CASE WHEN cod_cnes IS NULL OR cod_cbo IS NULL OR cns IS NULL OR competencia IS NULL
                     THEN line_no END
            ORDER BY source_file, line_no) AS srn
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
prod AS (SELECT cod_cnes, competencia, sum(qtd_apresentada)::BIGINT AS qa, sum(qtd_aprovada)::BIGINT AS qp
         FROM facts GROUP BY cod_cnes, competencia),
people AS (SELECT cod_cnes, competencia, count(DISTINCT cns) AS n,
                  sum(coalesce(ch_ambulatorial_sus, 0) + coalesce(ch_hospitalar_sus, 0) + coalesce(ch_outros, 0)) AS h
           FROM staff GROUP BY cod_cnes, competencia)
SELECT p.cod_cnes, p.competencia, qa AS qtd_apresentada_total, qp AS qtd_aprovada_total,
       coalesce(n, 0)::BIGINT AS staff_count, coalesce(h, 0)::BIGINT AS hours_total,
       CASE WHEN coalesce(n, 0) <> 0 THEN qp::DOUBLE / n END AS approved_per_staff
FROM prod p LEFT JOIN people s USING (cod_cnes, competencia)

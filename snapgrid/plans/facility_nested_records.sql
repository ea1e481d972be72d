-- Snapshots with their same-month staff and facts as sorted lists.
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
snaps AS (SELECT DISTINCT ON (cod_cnes, competencia) cod_cnes, competencia, nome_fantasia FROM facility_snapshots),
people AS (
    SELECT DISTINCT ON (cod_cnes, cod_cbo, cns, competencia) cod_cnes, competencia, cns, cod_cbo, profissional_nome
    FROM staff_links ORDER BY cod_cnes, cod_cbo, cns, competencia, source_file, line_no
),
staff_lists AS (
    SELECT cod_cnes, competencia,
           list({'cns': cns, 'cod_cbo': cod_cbo, 'profissional_nome': profissional_nome}
                ORDER BY cns, cod_cbo, profissional_nome) AS staff
    FROM people GROUP BY cod_cnes, competencia
),
fact_lists AS (
    SELECT cod_cnes, competencia,
           list({'cod_proced': cod_proced, 'cod_cbo': cod_cbo, 'situacao': situacao, 'qtd_aprovada': qtd_aprovada}
                ORDER BY cod_proced NULLS FIRST, cod_cbo NULLS FIRST, situacao NULLS FIRST, qtd_aprovada NULLS FIRST) AS facts
    FROM facts GROUP BY cod_cnes, competencia
)
SELECT s.cod_cnes, s.competencia, s.nome_fantasia, coalesce(st.staff, []) AS staff, coalesce(f.facts, []) AS facts
FROM snaps s LEFT JOIN staff_lists st USING (cod_cnes, competencia) LEFT JOIN fact_lists f USING (cod_cnes, competencia)

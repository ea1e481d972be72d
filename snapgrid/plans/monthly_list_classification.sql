-- The cascade of classified production under the fixed list and under each month's own list.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM production_extract
),
ranked AS (
    SELECT *, coalesce(situacao, '') AS sit,
           row_number() OVER (
               PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, ''),
                   CASE WHEN cod_cnes IS NULL OR competencia IS NULL OR cod_proced IS NULL
                             OR cod_cbo IS NULL THEN source_file END,
                   CASE WHEN cod_cnes IS NULL OR competencia IS NULL OR cod_proced IS NULL
                             OR cod_cbo IS NULL THEN line_no END
               ORDER BY source_file, line_no) AS rn
    FROM lines
),
facts AS (SELECT * FROM ranked WHERE rn = 1),
snap AS (
    SELECT DISTINCT ON (cod_cnes, competencia)
           cod_cnes, competencia, nome_fantasia, tipo_estabelecimento, nivel_atencao
    FROM facility_snapshots
),
rule AS (
    SELECT DISTINCT ON (cod_proced, cod_cbo) cod_proced, cod_cbo, natureza, especialidade, nivel_atencao
    FROM care_rules ORDER BY cod_proced, cod_cbo, line_no
),
aps AS (SELECT DISTINCT cod_cbo FROM aps_occupation_list WHERE cod_cbo IS NOT NULL),
monthly AS (
    SELECT DISTINCT competencia, cod_cbo FROM staff_links WHERE trim(equipe_tipo) IN ('ESF', 'ESB', 'EAP', 'EMULTI', 'ECR')
),
leveled AS (
    SELECT f.*, a.cod_cbo IS NOT NULL AS fixed, m.cod_cbo IS NOT NULL AS monthly,
           CASE
               WHEN r.cod_proced IS NOT NULL THEN r.nivel_atencao
               WHEN contains(s.nivel_atencao, '01 ATENCAO BASICA') THEN 'APS'
               WHEN contains(s.nivel_atencao, 'HOSPITALAR') THEN 'HOSPITALAR'
               WHEN contains(s.nivel_atencao, '02') OR contains(s.nivel_atencao, '04') THEN 'ESPECIALIZADA'
               ELSE 'NÃO CLASSIFICADO'
           END AS level
    FROM facts f
    ASOF JOIN snap s ON f.cod_cnes = s.cod_cnes AND f.competencia >= s.competencia
    LEFT JOIN rule r ON r.cod_proced = f.cod_proced AND r.cod_cbo = f.cod_cbo
    LEFT JOIN aps a ON a.cod_cbo = f.cod_cbo
    LEFT JOIN monthly m ON m.cod_cbo = f.cod_cbo AND m.competencia = f.competencia
)
SELECT source_file, line_no, cod_cnes, competencia, cod_proced, cod_cbo,
       CASE WHEN level <> 'CONTEXTUAL' THEN level WHEN fixed THEN 'APS' ELSE 'ESPECIALIZADA' END AS nivel_fixo,
       CASE WHEN level <> 'CONTEXTUAL' THEN level WHEN monthly THEN 'APS' ELSE 'ESPECIALIZADA' END AS nivel_mensal
FROM leveled

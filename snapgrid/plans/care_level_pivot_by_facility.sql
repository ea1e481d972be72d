-- Approved quantity per facility, year and care level.
WITH classified AS (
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
aps AS (SELECT DISTINCT cod_cbo FROM aps_occupation_list WHERE cod_cbo IS NOT NULL)
SELECT f.source_file, f.line_no, f.cod_cnes, f.competencia, f.cod_proced, f.cod_cbo,
       f.qtd_apresentada, f.qtd_aprovada, f.sit AS situacao, f.sit <> '' AS is_glosada,
       coalesce(sn.nome_curto, s.nome_fantasia) AS nome_estabelecimento,
       s.tipo_estabelecimento, p.descricao AS desc_procedimento, o.descricao AS desc_cbo,
       r.natureza, r.especialidade,
       CASE
           WHEN r.cod_proced IS NOT NULL AND r.nivel_atencao <> 'CONTEXTUAL' THEN r.nivel_atencao
           WHEN r.cod_proced IS NOT NULL AND a.cod_cbo IS NOT NULL THEN 'APS'
           WHEN r.cod_proced IS NOT NULL THEN 'ESPECIALIZADA'
           WHEN contains(s.nivel_atencao, '01 ATENCAO BASICA') THEN 'APS'
           WHEN contains(s.nivel_atencao, 'HOSPITALAR') THEN 'HOSPITALAR'
           WHEN contains(s.nivel_atencao, '02') OR contains(s.nivel_atencao, '04') THEN 'ESPECIALIZADA'
           ELSE 'NÃO CLASSIFICADO'
       END AS nivel_atencao_efetivo
FROM facts f
ASOF JOIN snap s ON f.cod_cnes = s.cod_cnes AND f.competencia >= s.competencia
LEFT JOIN facility_short_names sn ON sn.cod_cnes = f.cod_cnes
LEFT JOIN procedure_catalog p ON p.cod_proced = f.cod_proced
LEFT JOIN occupation_catalog o ON o.cod_cbo = f.cod_cbo
LEFT JOIN rule r ON r.cod_proced = f.cod_proced AND r.cod_cbo = f.cod_cbo
LEFT JOIN aps a ON a.cod_cbo = f.cod_cbo
)
SELECT cod_cnes, year(competencia)::INTEGER AS year,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo = 'APS'), 0)::BIGINT AS aps,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo = 'ESPECIALIZADA'), 0)::BIGINT AS especializada,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo = 'URGENCIA'), 0)::BIGINT AS urgencia,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo = 'HOSPITALAR'), 0)::BIGINT AS hospitalar,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo = 'APOIO_DIAGNOSTICO'), 0)::BIGINT AS apoio_diagnostico,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo = 'VIGILANCIA'), 0)::BIGINT AS vigilancia,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo = 'TFD'), 0)::BIGINT AS tfd,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo = 'NÃO CLASSIFICADO'), 0)::BIGINT AS nao_classificado,
       coalesce(sum(qtd_aprovada) FILTER (WHERE nivel_atencao_efetivo NOT IN ('APS', 'ESPECIALIZADA', 'URGENCIA', 'HOSPITALAR', 'APOIO_DIAGNOSTICO', 'VIGILANCIA', 'TFD', 'NÃO CLASSIFICADO')), 0)::BIGINT AS outros,
       sum(qtd_aprovada)::BIGINT AS total
FROM classified GROUP BY cod_cnes, year(competencia)

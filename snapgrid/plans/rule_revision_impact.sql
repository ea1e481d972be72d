-- Rule pairs whose newest valid line differs from the first one, and their production.
WITH valid AS (
    SELECT line_no, nullif(cod_proced, '') AS cod_proced, nullif(cod_cbo, '') AS cod_cbo, natureza,
           nullif(especialidade, '') AS especialidade, nivel_atencao
    FROM care_rules
    WHERE nullif(cod_proced, '') IN (SELECT cod_proced FROM procedure_catalog)
      AND nullif(cod_cbo, '') IN (SELECT cod_cbo FROM occupation_catalog)
      AND natureza IN ('Procedimento', 'Exame Laboratorial', 'Exame de Imagem / Diagnóstico', 'Consulta', 'Testes Rápidos e POCT', 'Procedimento Odontológico', 'Ações Coletivas e Educativas', 'Ações de Rede e Matriciamento', 'Acolhimento, Visita e Intervenção Territorial', 'Materiais e OPMEs')
      AND nivel_atencao IN ('APS', 'ESPECIALIZADA', 'URGENCIA', 'HOSPITALAR', 'APOIO_DIAGNOSTICO', 'VIGILANCIA', 'TFD', 'CONTEXTUAL')
),
ends AS (SELECT cod_proced, cod_cbo, min(line_no) AS kept_line, max(line_no) AS newest_line FROM valid GROUP BY ALL),
facts AS (
    SELECT DISTINCT ON (cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, '')) cod_proced, cod_cbo, qtd_aprovada
    FROM production_extract WHERE cod_cbo IS NOT NULL
    ORDER BY cod_cnes, competencia, cod_proced, cod_cbo, coalesce(situacao, ''), source_file, line_no
),
volume AS (SELECT cod_proced, cod_cbo, count(*) AS facts, sum(qtd_aprovada) AS total FROM facts GROUP BY ALL),
leveled AS (
    SELECT *, CASE WHEN nivel_atencao <> 'CONTEXTUAL' THEN nivel_atencao
                   WHEN cod_cbo IN (SELECT cod_cbo FROM aps_occupation_list) THEN 'APS' ELSE 'ESPECIALIZADA' END AS level
    FROM valid
)
SELECT e.cod_proced, e.cod_cbo, e.kept_line, e.newest_line, k.level AS kept_level, n.level AS newest_level,
       coalesce(v.facts, 0) AS facts, coalesce(v.total, 0)::BIGINT AS qtd_aprovada_total
FROM ends e
JOIN leveled k ON k.line_no = e.kept_line
JOIN leveled n ON n.line_no = e.newest_line
LEFT JOIN volume v ON v.cod_proced = e.cod_proced AND v.cod_cbo = e.cod_cbo
WHERE (k.natureza, k.especialidade, k.nivel_atencao) IS DISTINCT FROM (n.natureza, n.especialidade, n.nivel_atencao)

-- Constraint violations per table, check and column.
WITH checks AS (
SELECT 'occupation_catalog' AS table_name, 'not_null' AS check_name, 'cod_cbo' AS column_name, count(*) FILTER (WHERE nullif(cod_cbo, '') IS NULL) AS violations FROM occupation_catalog
UNION ALL
SELECT 'occupation_catalog' AS table_name, 'not_null' AS check_name, 'descricao' AS column_name, count(*) FILTER (WHERE nullif(descricao, '') IS NULL) AS violations FROM occupation_catalog
UNION ALL
SELECT 'procedure_catalog' AS table_name, 'not_null' AS check_name, 'cod_proced' AS column_name, count(*) FILTER (WHERE nullif(cod_proced, '') IS NULL) AS violations FROM procedure_catalog
UNION ALL
SELECT 'procedure_catalog' AS table_name, 'not_null' AS check_name, 'descricao' AS column_name, count(*) FILTER (WHERE nullif(descricao, '') IS NULL) AS violations FROM procedure_catalog
UNION ALL
SELECT 'facility_short_names' AS table_name, 'not_null' AS check_name, 'cod_cnes' AS column_name, count(*) FILTER (WHERE nullif(cod_cnes, '') IS NULL) AS violations FROM facility_short_names
UNION ALL
SELECT 'facility_short_names' AS table_name, 'not_null' AS check_name, 'nome_curto' AS column_name, count(*) FILTER (WHERE nullif(nome_curto, '') IS NULL) AS violations FROM facility_short_names
UNION ALL
SELECT 'aps_occupation_list' AS table_name, 'not_null' AS check_name, 'cod_cbo' AS column_name, count(*) FILTER (WHERE nullif(cod_cbo, '') IS NULL) AS violations FROM aps_occupation_list
UNION ALL
SELECT 'care_rules' AS table_name, 'not_null' AS check_name, 'cod_proced' AS column_name, count(*) FILTER (WHERE nullif(cod_proced, '') IS NULL) AS violations FROM care_rules
UNION ALL
SELECT 'care_rules' AS table_name, 'not_null' AS check_name, 'cod_cbo' AS column_name, count(*) FILTER (WHERE nullif(cod_cbo, '') IS NULL) AS violations FROM care_rules
UNION ALL
SELECT 'care_rules' AS table_name, 'not_null' AS check_name, 'natureza' AS column_name, count(*) FILTER (WHERE nullif(natureza, '') IS NULL) AS violations FROM care_rules
UNION ALL
SELECT 'care_rules' AS table_name, 'not_null' AS check_name, 'nivel_atencao' AS column_name, count(*) FILTER (WHERE nullif(nivel_atencao, '') IS NULL) AS violations FROM care_rules
UNION ALL
SELECT 'facility_snapshots' AS table_name, 'not_null' AS check_name, 'cod_cnes' AS column_name, count(*) FILTER (WHERE nullif(cod_cnes, '') IS NULL) AS violations FROM facility_snapshots
UNION ALL
SELECT 'facility_snapshots' AS table_name, 'not_null' AS check_name, 'competencia' AS column_name, count(*) FILTER (WHERE competencia IS NULL) AS violations FROM facility_snapshots
UNION ALL
SELECT 'facility_snapshots' AS table_name, 'not_null' AS check_name, 'nome_fantasia' AS column_name, count(*) FILTER (WHERE nullif(nome_fantasia, '') IS NULL) AS violations FROM facility_snapshots
UNION ALL
SELECT 'staff_links' AS table_name, 'not_null' AS check_name, 'cod_cnes' AS column_name, count(*) FILTER (WHERE nullif(cod_cnes, '') IS NULL) AS violations FROM staff_links
UNION ALL
SELECT 'staff_links' AS table_name, 'not_null' AS check_name, 'competencia' AS column_name, count(*) FILTER (WHERE competencia IS NULL) AS violations FROM staff_links
UNION ALL
SELECT 'staff_links' AS table_name, 'not_null' AS check_name, 'profissional_nome' AS column_name, count(*) FILTER (WHERE nullif(profissional_nome, '') IS NULL) AS violations FROM staff_links
UNION ALL
SELECT 'staff_links' AS table_name, 'not_null' AS check_name, 'cns' AS column_name, count(*) FILTER (WHERE nullif(cns, '') IS NULL) AS violations FROM staff_links
UNION ALL
SELECT 'staff_links' AS table_name, 'not_null' AS check_name, 'cod_cbo' AS column_name, count(*) FILTER (WHERE nullif(cod_cbo, '') IS NULL) AS violations FROM staff_links
UNION ALL
SELECT 'production_extract' AS table_name, 'not_null' AS check_name, 'cod_cnes' AS column_name, count(*) FILTER (WHERE nullif(cod_cnes, '') IS NULL) AS violations FROM production_extract
UNION ALL
SELECT 'production_extract' AS table_name, 'not_null' AS check_name, 'competencia' AS column_name, count(*) FILTER (WHERE competencia IS NULL) AS violations FROM production_extract
UNION ALL
SELECT 'production_extract' AS table_name, 'not_null' AS check_name, 'cod_proced' AS column_name, count(*) FILTER (WHERE nullif(cod_proced, '') IS NULL) AS violations FROM production_extract
UNION ALL
SELECT 'production_extract' AS table_name, 'not_null' AS check_name, 'cod_cbo' AS column_name, count(*) FILTER (WHERE nullif(cod_cbo, '') IS NULL) AS violations FROM production_extract
UNION ALL
SELECT 'production_extract' AS table_name, 'not_null' AS check_name, 'qtd_apresentada' AS column_name, count(*) FILTER (WHERE qtd_apresentada IS NULL) AS violations FROM production_extract
UNION ALL
SELECT 'production_extract' AS table_name, 'not_null' AS check_name, 'qtd_aprovada' AS column_name, count(*) FILTER (WHERE qtd_aprovada IS NULL) AS violations FROM production_extract
UNION ALL
SELECT 'care_rules', 'domain', 'natureza', count(*) FILTER (WHERE nullif(natureza, '') NOT IN ('Procedimento', 'Exame Laboratorial', 'Exame de Imagem / Diagnóstico', 'Consulta', 'Testes Rápidos e POCT', 'Procedimento Odontológico', 'Ações Coletivas e Educativas', 'Ações de Rede e Matriciamento', 'Acolhimento, Visita e Intervenção Territorial', 'Materiais e OPMEs')) FROM care_rules
UNION ALL
SELECT 'care_rules', 'domain', 'nivel_atencao', count(*) FILTER (WHERE nullif(nivel_atencao, '') NOT IN ('APS', 'ESPECIALIZADA', 'URGENCIA', 'HOSPITALAR', 'APOIO_DIAGNOSTICO', 'VIGILANCIA', 'TFD', 'CONTEXTUAL')) FROM care_rules
UNION ALL
SELECT 'aps_occupation_list', 'foreign_key', 'cod_cbo', count(*) FILTER (WHERE nullif(cod_cbo, '') IS NOT NULL AND nullif(cod_cbo, '') NOT IN (SELECT nullif(cod_cbo, '') FROM occupation_catalog WHERE nullif(cod_cbo, '') IS NOT NULL)) FROM aps_occupation_list
UNION ALL
SELECT 'care_rules', 'foreign_key', 'cod_proced', count(*) FILTER (WHERE nullif(cod_proced, '') IS NOT NULL AND nullif(cod_proced, '') NOT IN (SELECT nullif(cod_proced, '') FROM procedure_catalog WHERE nullif(cod_proced, '') IS NOT NULL)) FROM care_rules
UNION ALL
SELECT 'care_rules', 'foreign_key', 'cod_cbo', count(*) FILTER (WHERE nullif(cod_cbo, '') IS NOT NULL AND nullif(cod_cbo, '') NOT IN (SELECT nullif(cod_cbo, '') FROM occupation_catalog WHERE nullif(cod_cbo, '') IS NOT NULL)) FROM care_rules
UNION ALL
SELECT 'staff_links', 'foreign_key', 'cod_cbo', count(*) FILTER (WHERE nullif(cod_cbo, '') IS NOT NULL AND nullif(cod_cbo, '') NOT IN (SELECT nullif(cod_cbo, '') FROM occupation_catalog WHERE nullif(cod_cbo, '') IS NOT NULL)) FROM staff_links
UNION ALL
SELECT 'production_extract', 'foreign_key', 'cod_proced', count(*) FILTER (WHERE nullif(cod_proced, '') IS NOT NULL AND nullif(cod_proced, '') NOT IN (SELECT nullif(cod_proced, '') FROM procedure_catalog WHERE nullif(cod_proced, '') IS NOT NULL)) FROM production_extract
UNION ALL
SELECT 'production_extract', 'foreign_key', 'cod_cbo', count(*) FILTER (WHERE nullif(cod_cbo, '') IS NOT NULL AND nullif(cod_cbo, '') NOT IN (SELECT nullif(cod_cbo, '') FROM occupation_catalog WHERE nullif(cod_cbo, '') IS NOT NULL)) FROM production_extract
UNION ALL
SELECT 'staff_links', 'foreign_key', 'cod_cnes,competencia', count(*) FROM staff_links x
WHERE nullif(x.cod_cnes, '') IS NOT NULL AND x.competencia IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facility_snapshots s WHERE nullif(s.cod_cnes, '') = x.cod_cnes AND s.competencia = x.competencia)
UNION ALL
SELECT 'production_extract', 'foreign_key', 'cod_cnes,competencia', count(*) FROM production_extract x
WHERE nullif(x.cod_cnes, '') IS NOT NULL AND x.competencia IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facility_snapshots s WHERE nullif(s.cod_cnes, '') = x.cod_cnes AND s.competencia = x.competencia)
UNION ALL
SELECT 'staff_links', 'type', 'ch_ambulatorial_sus', count(*) FILTER (WHERE nullif(ch_ambulatorial_sus, '') IS NOT NULL AND regexp_extract(ch_ambulatorial_sus, '^\s*([+-]?[0-9]+)', 1) = '') FROM staff_links
UNION ALL
SELECT 'staff_links', 'type', 'ch_hospitalar_sus', count(*) FILTER (WHERE nullif(ch_hospitalar_sus, '') IS NOT NULL AND regexp_extract(ch_hospitalar_sus, '^\s*([+-]?[0-9]+)', 1) = '') FROM staff_links
UNION ALL
SELECT 'staff_links', 'type', 'ch_outros', count(*) FILTER (WHERE nullif(ch_outros, '') IS NOT NULL AND regexp_extract(ch_outros, '^\s*([+-]?[0-9]+)', 1) = '') FROM staff_links
)
SELECT table_name, check_name, column_name, violations::BIGINT AS violations FROM checks WHERE violations > 0

-- Records that need manual review.
SELECT 'rule' AS record_type, line_no::VARCHAR AS record_key, 'natureza' AS reason, natureza AS value
FROM care_rules WHERE natureza IS NULL OR natureza NOT IN ('Procedimento', 'Exame Laboratorial', 'Exame de Imagem / Diagnóstico', 'Consulta', 'Testes Rápidos e POCT', 'Procedimento Odontológico', 'Ações Coletivas e Educativas', 'Ações de Rede e Matriciamento', 'Acolhimento, Visita e Intervenção Territorial', 'Materiais e OPMEs')
UNION ALL
SELECT 'rule', line_no::VARCHAR, 'nivel_atencao', nivel_atencao
FROM care_rules WHERE nivel_atencao IS NULL OR nivel_atencao NOT IN ('APS', 'ESPECIALIZADA', 'URGENCIA', 'HOSPITALAR', 'APOIO_DIAGNOSTICO', 'VIGILANCIA', 'TFD', 'CONTEXTUAL')
UNION ALL
SELECT 'facility', cod_cnes, 'nao_se_aplica', nivel_atencao
FROM (SELECT DISTINCT ON (cod_cnes) cod_cnes, nivel_atencao FROM facility_snapshots ORDER BY cod_cnes, competencia DESC)
WHERE contains(nivel_atencao, 'NAO SE APLICA')

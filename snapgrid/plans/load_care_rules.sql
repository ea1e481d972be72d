-- Rule table after a first load.
WITH r AS (
    SELECT line_no, nullif(cod_proced, '') AS cod_proced, nullif(cod_cbo, '') AS cod_cbo, nullif(natureza, '') AS natureza, nullif(especialidade, '') AS especialidade, nullif(nivel_atencao, '') AS nivel_atencao FROM care_rules
)
SELECT DISTINCT ON (cod_proced, cod_cbo) cod_proced, cod_cbo, natureza, especialidade, nivel_atencao, line_no
FROM r
WHERE cod_proced IN (SELECT nullif(cod_proced, '') FROM procedure_catalog)
  AND cod_cbo IN (SELECT nullif(cod_cbo, '') FROM occupation_catalog)
  AND natureza IN ('Procedimento', 'Exame Laboratorial', 'Exame de Imagem / Diagnóstico', 'Consulta', 'Testes Rápidos e POCT', 'Procedimento Odontológico', 'Ações Coletivas e Educativas', 'Ações de Rede e Matriciamento', 'Acolhimento, Visita e Intervenção Territorial', 'Materiais e OPMEs')
  AND nivel_atencao IN ('APS', 'ESPECIALIZADA', 'URGENCIA', 'HOSPITALAR', 'APOIO_DIAGNOSTICO', 'VIGILANCIA', 'TFD', 'CONTEXTUAL')
  AND line_no IS NOT NULL
ORDER BY cod_proced, cod_cbo, line_no

-- Occupations working in primary-care teams per month.
SELECT competencia, s.cod_cbo, count(DISTINCT cns) AS professionals, count(DISTINCT equipe_ine) AS teams,
       bool_or(a.cod_cbo IS NOT NULL) AS in_static_list
FROM staff_links s LEFT JOIN (SELECT DISTINCT cod_cbo FROM aps_occupation_list) a ON a.cod_cbo = s.cod_cbo
WHERE trim(equipe_tipo) IN ('ESF', 'ESB', 'EAP', 'EMULTI', 'ECR')
GROUP BY competencia, s.cod_cbo

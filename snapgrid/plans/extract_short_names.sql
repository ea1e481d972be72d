-- Clean short-name table.
WITH trimmed AS (
    SELECT nullif(regexp_replace(cod_cnes, '^\s+|\s+$', '', 'g'), '') AS cod_cnes,
           nullif(regexp_replace(nome_curto, '^\s+|\s+$', '', 'g'), '') AS nome_curto,
           nullif(regexp_replace(nome_oficial, '^\s+|\s+$', '', 'g'), '') AS nome_oficial
    FROM facility_short_names
)
SELECT DISTINCT ON (cod_cnes) cod_cnes, nome_curto, nome_oficial
FROM trimmed WHERE nome_curto IS NOT NULL ORDER BY cod_cnes, nome_curto, nome_oficial

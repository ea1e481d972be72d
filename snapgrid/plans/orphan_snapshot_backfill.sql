-- Pairs without a snapshot, the earlier snapshot that stands in, and the rows that it lets in.
WITH given AS (
    SELECT DISTINCT cod_cnes, competencia FROM facility_snapshots
    WHERE cod_cnes <> '' AND competencia IS NOT NULL AND nome_fantasia <> ''
),
pairs AS (
    SELECT cod_cnes, competencia FROM staff_links WHERE cod_cnes <> '' AND competencia IS NOT NULL
    UNION SELECT cod_cnes, competencia FROM production_extract WHERE cod_cnes <> '' AND competencia IS NOT NULL
),
orphans AS (
    SELECT p.*, (SELECT max(g.competencia) FROM given g WHERE g.cod_cnes = p.cod_cnes AND g.competencia < p.competencia) AS copied_from
    FROM pairs p ANTI JOIN given USING (cod_cnes, competencia)
),
let_in AS (SELECT cod_cnes, competencia FROM orphans WHERE copied_from IS NOT NULL),
staff AS (
    SELECT cod_cnes, competencia, count(DISTINCT (cod_cbo, cns)) AS n
    FROM staff_links SEMI JOIN let_in USING (cod_cnes, competencia)
    WHERE profissional_nome <> '' AND cns <> '' AND cod_cbo IN (SELECT cod_cbo FROM occupation_catalog)
      AND regexp_matches(coalesce(nullif(ch_ambulatorial_sus, ''), '0'), '^\s*[+-]?[0-9]')
      AND regexp_matches(coalesce(nullif(ch_hospitalar_sus, ''), '0'), '^\s*[+-]?[0-9]')
      AND regexp_matches(coalesce(nullif(ch_outros, ''), '0'), '^\s*[+-]?[0-9]')
    GROUP BY ALL
),
production AS (
    SELECT cod_cnes, competencia, count(DISTINCT (cod_proced, cod_cbo, coalesce(situacao, ''))) AS n
    FROM production_extract SEMI JOIN let_in USING (cod_cnes, competencia)
    WHERE cod_cbo IN (SELECT cod_cbo FROM occupation_catalog) AND cod_proced IN (SELECT cod_proced FROM procedure_catalog)
      AND qtd_apresentada IS NOT NULL AND qtd_aprovada IS NOT NULL
    GROUP BY ALL
)
SELECT o.cod_cnes, o.competencia, o.copied_from, coalesce(s.n, 0) AS staff_rows, coalesce(p.n, 0) AS production_rows
FROM orphans o
LEFT JOIN staff s ON s.cod_cnes = o.cod_cnes AND s.competencia = o.competencia
LEFT JOIN production p ON p.cod_cnes = o.cod_cnes AND p.competencia = o.competencia

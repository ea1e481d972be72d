-- Procedure rejection rate and lift.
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
per_proc AS (
    SELECT cod_proced, count(*) AS facts, count(*) FILTER (WHERE situacao <> '') AS rejected_facts
    FROM facts GROUP BY cod_proced
),
overall AS (SELECT sum(rejected_facts)::DOUBLE / sum(facts) AS r FROM per_proc)
SELECT p.cod_proced, c.descricao, facts, rejected_facts,
       rejected_facts::DOUBLE / facts AS rate,
       CASE WHEN o.r > 0 THEN (rejected_facts::DOUBLE / facts) / o.r END AS lift
FROM per_proc p CROSS JOIN overall o LEFT JOIN procedure_catalog c USING (cod_proced)

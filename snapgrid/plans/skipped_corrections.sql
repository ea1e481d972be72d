-- Facts whose newest line differs from the first line, which is the one stored.
WITH lines AS (
    SELECT DISTINCT ON (source_file, line_no) *, coalesce(situacao, '') AS sit FROM production_extract
    WHERE cod_cnes IS NOT NULL AND competencia IS NOT NULL AND cod_proced IS NOT NULL AND cod_cbo IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, sit) AS lines
    FROM lines WINDOW w AS (PARTITION BY cod_cnes, competencia, cod_proced, cod_cbo, sit ORDER BY source_file, line_no)
)
SELECT a.cod_cnes, a.competencia, a.cod_proced, a.cod_cbo, a.sit AS situacao, a.lines,
       a.source_file AS kept_file, a.line_no AS kept_line, b.source_file AS newest_file, b.line_no AS newest_line,
       b.qtd_apresentada::BIGINT - a.qtd_apresentada AS qtd_apresentada_change,
       b.qtd_aprovada::BIGINT - a.qtd_aprovada AS qtd_aprovada_change,
       (b.val_apresentado - a.val_apresentado)::DECIMAL(13,2) AS val_apresentado_change,
       (b.val_aprovado - a.val_aprovado)::DECIMAL(13,2) AS val_aprovado_change
FROM numbered a JOIN numbered b USING (cod_cnes, competencia, cod_proced, cod_cbo, sit)
WHERE a.n = 1 AND b.n = b.lines
  AND (a.qtd_apresentada, a.qtd_aprovada, a.val_apresentado, a.val_aprovado)
      IS DISTINCT FROM (b.qtd_apresentada, b.qtd_aprovada, b.val_apresentado, b.val_aprovado)

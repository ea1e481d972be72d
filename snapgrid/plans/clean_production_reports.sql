-- Fact extract from raw per-facility reports, passing batches only.
WITH parsed AS (
    SELECT source_file, regexp_extract(source_file, '_([0-9]{6})[^_]*$', 1) AS batch_month,
           trim(cnes) AS cod_cnes,
           make_date(split_part(trim(competencia), '/', 2)::INTEGER, split_part(trim(competencia), '/', 1)::INTEGER, 1) AS competencia,
           CASE WHEN length(regexp_replace(procedimento, '[^0-9]', '', 'g')) = 10
                THEN left(regexp_replace(procedimento, '[^0-9]', '', 'g'), 9)
                ELSE regexp_replace(procedimento, '[^0-9]', '', 'g') END AS cod_proced,
           trim(cbo) AS cod_cbo,
           replace(trim(qtd_apresentada), '.', '')::BIGINT AS qtd_apresentada,
           replace(trim(qtd_aprovada), '.', '')::BIGINT AS qtd_aprovada,
           replace(replace(trim(val_apresentado), '.', ''), ',', '.')::DECIMAL(12,2) AS val_apresentado,
           replace(replace(trim(val_aprovado), '.', ''), ',', '.')::DECIMAL(12,2) AS val_aprovado,
           coalesce(nullif(situacao, 'APROVADO TOTALMENTE'), '') AS situacao
    FROM production_report_rows
),
failed AS (
    SELECT batch_month FROM parsed GROUP BY batch_month, cod_cnes HAVING count(DISTINCT source_file) >= 2
    UNION
    SELECT batch_month FROM parsed GROUP BY batch_month HAVING count(DISTINCT competencia) > 1
)
SELECT cod_cnes, competencia, cod_proced, cod_cbo,
       sum(qtd_apresentada)::BIGINT AS qtd_apresentada, sum(qtd_aprovada)::BIGINT AS qtd_aprovada,
       sum(val_apresentado)::DECIMAL(22,2) AS val_apresentado, sum(val_aprovado)::DECIMAL(22,2) AS val_aprovado,
       situacao
FROM parsed WHERE batch_month NOT IN (SELECT batch_month FROM failed)
GROUP BY cod_cnes, competencia, cod_proced, cod_cbo, situacao

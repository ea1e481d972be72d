-- Versioned facility records with validity intervals.
WITH snaps AS (
    SELECT DISTINCT ON (cod_cnes, competencia) cod_cnes, competencia, nome_fantasia,
           tipo_estabelecimento, nivel_atencao, status
    FROM facility_snapshots
),
marked AS (
    SELECT *, CASE WHEN lag(competencia) OVER w IS NULL
                     OR nome_fantasia IS DISTINCT FROM lag(nome_fantasia) OVER w
                     OR tipo_estabelecimento IS DISTINCT FROM lag(tipo_estabelecimento) OVER w
                     OR nivel_atencao IS DISTINCT FROM lag(nivel_atencao) OVER w
                     OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS start
    FROM snaps WINDOW w AS (PARTITION BY cod_cnes ORDER BY competencia)
),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY cod_cnes ORDER BY competencia
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM marked
),
runs AS (
    SELECT cod_cnes, version, min(competencia) AS valid_from, count(*) AS snapshots,
           arg_min_null(nome_fantasia, competencia) AS nome_fantasia,
           arg_min_null(tipo_estabelecimento, competencia) AS tipo_estabelecimento,
           arg_min_null(nivel_atencao, competencia) AS nivel_atencao,
           arg_min_null(status, competencia) AS status
    FROM numbered GROUP BY cod_cnes, version
)
SELECT cod_cnes, version::INTEGER AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY cod_cnes ORDER BY version) AS valid_to,
       snapshots::INTEGER AS snapshots, nome_fantasia, tipo_estabelecimento, nivel_atencao, status
FROM runs

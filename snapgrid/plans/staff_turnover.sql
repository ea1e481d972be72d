-- Joiners and leavers per facility and month.
WITH presence AS (
    SELECT DISTINCT cod_cnes, date_trunc('month', competencia)::DATE AS m, cns FROM staff_links
),
months AS (
    SELECT DISTINCT cod_cnes, m FROM presence
    UNION
    SELECT DISTINCT cod_cnes, (m + INTERVAL 1 MONTH)::DATE FROM presence
),
bounded AS (SELECT * FROM months WHERE m <= (SELECT max(m) FROM presence))
SELECT b.cod_cnes, b.m AS competencia,
       (SELECT count(*) FROM presence p WHERE p.cod_cnes = b.cod_cnes AND p.m = b.m) AS headcount,
       (SELECT count(*) FROM presence p WHERE p.cod_cnes = b.cod_cnes AND p.m = b.m
            AND NOT EXISTS (SELECT 1 FROM presence q WHERE q.cod_cnes = p.cod_cnes AND q.cns = p.cns
                            AND q.m = (b.m - INTERVAL 1 MONTH)::DATE)) AS joiners,
       (SELECT count(*) FROM presence q WHERE q.cod_cnes = b.cod_cnes AND q.m = (b.m - INTERVAL 1 MONTH)::DATE
            AND NOT EXISTS (SELECT 1 FROM presence p WHERE p.cod_cnes = q.cod_cnes AND p.cns = q.cns
                            AND p.m = b.m)) AS leavers
FROM bounded b

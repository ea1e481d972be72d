-- Batch files that mix reporting months.
SELECT source_file, count(DISTINCT competencia) AS months, min(competencia) AS first_month,
       max(competencia) AS last_month, count(*) AS lines
FROM production_extract GROUP BY source_file HAVING count(DISTINCT competencia) > 1

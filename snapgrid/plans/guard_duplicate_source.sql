-- Facilities reported in two or more files of one batch.
SELECT regexp_extract(source_file, '_([0-9]{6})[^_]*$', 1) AS batch_month, trim(cnes) AS cod_cnes,
       count(DISTINCT source_file) AS files, count(*) AS lines
FROM production_report_rows GROUP BY 1, 2 HAVING count(DISTINCT source_file) >= 2

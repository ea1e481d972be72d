-- Facility networks linked by shared professionals.
WITH RECURSIVE links AS (SELECT DISTINCT cod_cnes, cns FROM staff_links),
edges AS (
    SELECT DISTINCT a.cod_cnes AS a, b.cod_cnes AS b FROM links a JOIN links b ON a.cns = b.cns
),
reach(a, b) AS (
    SELECT a, b FROM edges
    UNION
    SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
),
comp AS (SELECT a AS cod_cnes, min(b) AS component FROM reach GROUP BY a)
SELECT cod_cnes, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp

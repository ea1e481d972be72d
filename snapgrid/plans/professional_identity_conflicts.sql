-- Identifiers carrying different normalised names.
WITH named AS (
    SELECT cns, upper(trim(regexp_replace(profissional_nome, '\s+', ' ', 'g'))) AS n FROM staff_links
)
SELECT cns, count(DISTINCT n) AS names, min(n) AS first_name, max(n) AS last_name, count(*) AS lines
FROM named GROUP BY cns HAVING count(DISTINCT n) >= 2

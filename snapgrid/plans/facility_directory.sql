-- Newest snapshot per facility with its display name.
WITH latest AS (
    SELECT DISTINCT ON (cod_cnes) * FROM facility_snapshots ORDER BY cod_cnes, competencia DESC
)
SELECT l.cod_cnes, coalesce(s.nome_curto, l.nome_fantasia) AS nome_exibicao, l.nome_fantasia, l.cnpj,
       l.tipo_estabelecimento, l.nivel_atencao, l.status, l.telefone, l.diretor, l.location,
       l.competencia AS competencia_referencia
FROM latest l LEFT JOIN facility_short_names s USING (cod_cnes)

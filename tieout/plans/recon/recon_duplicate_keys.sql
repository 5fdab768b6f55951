-- uses: recon_status
SELECT
  fecha_corte,
  formato,
  entidad,
  cuenta,
  count(DISTINCT record_id) AS n_source,
  count(DISTINCT row_id) AS n_target,
  count(*) AS n_result,
  CASE
    WHEN fecha_corte ISNULL OR formato ISNULL OR coalesce(entidad, '') = ''
      OR coalesce(cuenta, '') = '' THEN 'incomplete'
    WHEN n_source > 1 AND n_target > 1 THEN 'both_repeated'
    WHEN n_source > 1 THEN 'source_repeated'
    WHEN n_target > 1 THEN 'target_repeated'
  END AS problem
FROM recon_status
GROUP BY fecha_corte, formato, entidad, cuenta
HAVING problem NOTNULL

WITH links (fcsc_fecha_balance, link, id, listed, in_force) AS (
  SELECT fcsc_fecha_balance, 'version', fcsc_for_id, for_id NOTNULL,
    fcsc_fecha_balance BETWEEN for_fecha_desde AND for_fecha_hasta
  FROM form_facts LEFT JOIN form_versions ON for_id = fcsc_for_id
  UNION ALL
  SELECT fcsc_fecha_balance, 'entity', fcsc_ent_id, ent_id NOTNULL, true
  FROM form_facts LEFT JOIN entities ON ent_id = fcsc_ent_id
  UNION ALL
  SELECT fcsc_fecha_balance, 'column', fcsc_col_id, col_id NOTNULL,
    fcsc_fecha_balance BETWEEN col_fecha_desde AND col_fecha_hasta
  FROM form_facts LEFT JOIN form_columns ON col_id = fcsc_col_id
  UNION ALL
  SELECT fcsc_fecha_balance, 'unit', fcsc_uca_id, uca_id NOTNULL,
    fcsc_fecha_balance BETWEEN uca_fecha_desde AND uca_fecha_hasta
  FROM form_facts LEFT JOIN capture_units ON uca_id = fcsc_uca_id
  UNION ALL
  SELECT fcsc_fecha_balance, 'line', fcsc_rgl_id, rgl_id NOTNULL,
    fcsc_fecha_balance BETWEEN rgl_fecha_desde AND rgl_fecha_hasta
  FROM form_facts LEFT JOIN form_lines ON rgl_id = fcsc_rgl_id
  UNION ALL
  SELECT fcsc_fecha_balance, 'batch', sk_lote, sk_lote IN (SELECT sk_lote FROM batch_register), true
  FROM form_facts
)
SELECT
  fcsc_fecha_balance,
  link,
  count(*) AS n_facts,
  count(*) - count(id) AS n_null,
  count(id) FILTER (NOT listed) AS n_unlisted,
  count(id) FILTER (listed AND in_force IS NOT TRUE) AS n_not_valid
FROM links
GROUP BY ALL

-- uses: new_facts, registered_batches, shared_batches
WITH submissions AS (
  SELECT codigo_formato, fecha_corte, tipo_entidad, codigo_entidad,
    list(DISTINCT registered_lote) AS batches,
    coalesce(list(DISTINCT ent_id) FILTER (ent_id NOTNULL), []) AS ids
  FROM form_rows r
  JOIN registered_batches b USING (fecha_corte, tipo_entidad, codigo_entidad)
  LEFT JOIN entities ON ent_tipo = tipo_entidad AND ent_entidad = codigo_entidad
  WHERE b.cidt IS NOT DISTINCT FROM r.cidt
  GROUP BY ALL
), stored AS (
  SELECT f.*, for_codigo, s.sk_lote NOTNULL AS is_shared
  FROM form_facts f
  JOIN form_versions ON for_id = fcsc_for_id
  LEFT JOIN shared_batches s ON s.sk_lote = f.sk_lote AND s.fcsc_fecha_balance = f.fcsc_fecha_balance
), contested AS (
  SELECT *, count(*) AS copies
  FROM new_facts SEMI JOIN shared_batches USING (sk_lote, fcsc_fecha_balance)
  WHERE fcsc_ent_id ISNULL
  GROUP BY ALL
), figures AS (
  SELECT codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, 0 AS expected, 0 AS n, true AS is_current
  FROM submissions
  UNION ALL
  SELECT codigo_formato, fcsc_fecha_balance, tipo_entidad, codigo_entidad, 1, 0, true FROM new_facts
  UNION ALL
  SELECT codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, 0, 1,
    list_contains(batches, sk_lote) AND (fcsc_ent_id NOTNULL OR ids = [])
  FROM submissions JOIN stored ON for_codigo = codigo_formato AND fcsc_fecha_balance = fecha_corte
  WHERE list_contains(ids, fcsc_ent_id)
    OR (fcsc_ent_id ISNULL AND list_contains(batches, sk_lote) AND NOT is_shared)
  UNION ALL
  SELECT codigo_formato, fcsc_fecha_balance, tipo_entidad, codigo_entidad, 0,
    least(copies, (
      SELECT count(*) FROM form_facts f
      WHERE f.fcsc_ent_id ISNULL
        AND (f.sk_lote, f.fcsc_fecha_balance, f.fcsc_for_id, f.fcsc_col_id, f.fcsc_uca_id,
             f.fcsc_rgl_id, f.fcsc_columna_valor, f.fcsc_columna_numero, f.fcsc_columna_fecha,
             f.fcsc_columna_desc)
          IS NOT DISTINCT FROM
            (c.sk_lote, c.fcsc_fecha_balance, c.fcsc_for_id, c.fcsc_col_id, c.fcsc_uca_id,
             c.fcsc_rgl_id, c.fcsc_columna_valor, c.fcsc_columna_numero, c.fcsc_columna_fecha,
             c.fcsc_columna_desc)
    )), true
  FROM contested c
)
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad,
  sum(expected)::BIGINT AS n_expected,
  sum(n)::BIGINT AS n_stored,
  (sum(n) FILTER (is_current))::BIGINT AS n_current,
  CASE
    WHEN n_stored = 0 AND n_expected = 0 THEN 'nothing_to_load'
    WHEN n_stored = 0 THEN 'new'
    WHEN n_stored = n_expected AND n_stored = n_current THEN 'loaded'
    ELSE 'outdated'
  END AS state
FROM figures
GROUP BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad

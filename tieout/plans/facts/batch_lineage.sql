WITH entries AS (
  SELECT
    sk_lote,
    count(*) AS n,
    count(DISTINCT (fecha_corte, tipo_entidad, codigo_entidad, cidt)) AS transmissions,
    min(fecha_ejecucion) AS first_run
  FROM batch_register
  WHERE n_proceso = 8
  GROUP BY ALL
), loaded AS (
  SELECT sk_lote, count(*) AS n, count(DISTINCT fcsc_for_id) AS versions
  FROM form_facts
  WHERE sk_lote NOTNULL
  GROUP BY ALL
)
SELECT
  sk_lote,
  coalesce(entries.n, 0) AS n_registered,
  coalesce(transmissions, 0) AS n_transmissions,
  first_run,
  coalesce(loaded.n, 0) AS n_facts,
  coalesce(versions, 0) AS n_versions,
  CASE
    WHEN n_registered = 0 THEN 'unregistered'
    WHEN n_transmissions > 1 THEN 'shared'
    WHEN n_facts = 0 THEN 'empty'
    ELSE 'loaded'
  END AS state
FROM entries FULL JOIN loaded USING (sk_lote)

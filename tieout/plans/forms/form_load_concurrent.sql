-- uses: facts_after_load, form_typed_facts, registered_batches
WITH new_batches AS (
  SELECT DISTINCT fcsc_fecha_balance, fcsc_ent_id, f.tipo_entidad, f.codigo_entidad, f.cidt
  FROM form_typed_facts f
  JOIN registered_batches b USING (tipo_entidad, codigo_entidad)
  WHERE is_new AND b.fecha_corte = fcsc_fecha_balance AND b.cidt IS NOT DISTINCT FROM f.cidt
)
SELECT
  fcsc_fecha_balance,
  fcsc_ent_id,
  count(*) AS n_facts,
  count(DISTINCT fcsc_for_id) AS n_versions,
  count(DISTINCT nullif(sk_lote, -1)) + (
    SELECT count(*) FROM new_batches n
    WHERE n.fcsc_fecha_balance = f.fcsc_fecha_balance
      AND n.fcsc_ent_id IS NOT DISTINCT FROM f.fcsc_ent_id
  ) AS n_batches,
  sum(try_cast(fcsc_columna_valor::VARCHAR AS DECIMAL(29, 2))) AS total
FROM facts_after_load f
GROUP BY fcsc_fecha_balance, fcsc_ent_id

-- The facts that a load stores, after their submission, with -1 for a newly registered batch id.
-- uses: form_typed_facts, registered_batches
SELECT
  f.* EXCLUDE (cidt),
  coalesce(registered_lote, -1) AS sk_lote,
  NULL::BIGINT AS sk_lote_upd,
  1 AS cod_severidad
FROM form_typed_facts f
JOIN registered_batches b ON b.fecha_corte = fcsc_fecha_balance AND b.tipo_entidad = f.tipo_entidad
  AND b.codigo_entidad = f.codigo_entidad AND b.cidt IS NOT DISTINCT FROM f.cidt

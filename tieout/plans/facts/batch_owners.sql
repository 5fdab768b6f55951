-- The batch ids and dates for which the register names exactly one entity.
SELECT
  sk_lote,
  fecha_corte AS fcsc_fecha_balance,
  any_value(b.tipo_entidad) AS tipo_entidad,
  any_value(b.codigo_entidad) AS codigo_entidad,
  max(fecha_ejecucion) AS run_at
FROM batch_register b
WHERE n_proceso = 8
GROUP BY sk_lote, fecha_corte
HAVING count(DISTINCT (b.tipo_entidad, b.codigo_entidad)) = 1

-- Each waiting transmission with the batch id that the register has for it, if any.
SELECT
  r.fecha_corte,
  r.tipo_entidad,
  r.codigo_entidad,
  r.cidt,
  min(sk_lote) AS registered_lote,
  registered_lote ISNULL AS is_new
FROM form_rows r
LEFT JOIN (FROM batch_register WHERE n_proceso = 8 AND proceso = 'carga_formato') b
  ON b.fecha_corte = r.fecha_corte AND b.tipo_entidad = r.tipo_entidad
  AND b.codigo_entidad = r.codigo_entidad AND b.cidt IS NOT DISTINCT FROM r.cidt
GROUP BY r.fecha_corte, r.tipo_entidad, r.codigo_entidad, r.cidt

SELECT
  ent_id,
  codigo_formato,
  coalesce(ent_tipo_hom, ent_tipo) AS tipo_efectivo,
  count(codigo_formato) AS n_rows,
  count(DISTINCT [cidt]) FILTER (codigo_formato NOTNULL) AS n_cidt,
  max(recibido_en) AS last_received
FROM entities
LEFT JOIN form_rows ON fecha_corte = DATE '2024-09-30'
  AND tipo_entidad = coalesce(ent_tipo_hom, ent_tipo) AND codigo_entidad = ent_entidad
GROUP BY ALL

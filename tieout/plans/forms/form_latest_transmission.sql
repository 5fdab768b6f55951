SELECT DISTINCT *
FROM form_rows
QUALIFY cidt IS NOT DISTINCT FROM first_value(cidt) OVER (
  PARTITION BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad
  ORDER BY recibido_en DESC, cidt DESC NULLS LAST
)

-- uses: resolved_cells
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, cidt,
  cod_unidad_captura, cod_subcuenta, consecutivo, numero_columna, valor,
  for_id, ent_id, col_id, uca_id, rgl_id, tipdat_nombre
FROM resolved_cells

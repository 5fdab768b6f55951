-- The numeric cells with every match in the entities and in the layout valid on their cut date.
-- uses: all_cells
SELECT c.*, for_id, ent_id, col_id, uca_id, rgl_id, tipdat_nombre
FROM all_cells c
JOIN form_versions ON for_codigo = codigo_formato
  AND fecha_corte BETWEEN for_fecha_desde AND for_fecha_hasta
LEFT JOIN entities ON ent_tipo = tipo_entidad AND ent_entidad = codigo_entidad
LEFT JOIN form_columns ON col_for_id = for_id AND col_codigo = numero_columna
  AND fecha_corte BETWEEN col_fecha_desde AND col_fecha_hasta
LEFT JOIN capture_units ON uca_for_id = for_id AND uca_codigo = cod_unidad_captura
  AND fecha_corte BETWEEN uca_fecha_desde AND uca_fecha_hasta
LEFT JOIN form_lines ON rgl_for_id = for_id AND rgl_uca_id = uca_id AND rgl_codigo = cod_subcuenta
  AND fecha_corte BETWEEN rgl_fecha_desde AND rgl_fecha_hasta
LEFT JOIN unit_column_types ON relucacol_uca_id = uca_id AND relucacol_col_id = col_id
  AND fecha_corte BETWEEN relucacol_fecha_desde AND relucacol_fecha_hasta
WHERE valor NOTNULL

-- uses: all_cells
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, cidt,
  cod_unidad_captura, cod_subcuenta, consecutivo, numero_columna, valor
FROM all_cells
WHERE valor NOTNULL

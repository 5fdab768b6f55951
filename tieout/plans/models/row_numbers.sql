-- Every form row with its cells as a list of numbers.
-- uses: all_cells
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad,
  cod_unidad_captura, cod_subcuenta, consecutivo, row_no,
  list(valor ORDER BY numero_columna) AS col
FROM all_cells
GROUP BY ALL

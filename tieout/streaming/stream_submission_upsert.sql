-- uses: all_cells
SELECT
  codigo_formato,
  fecha_corte,
  tipo_entidad,
  codigo_entidad,
  cidt,
  count(*) OVER submission AS n_cidt,
  count(*) AS n_rows,
  sum(amount) AS balance,
  min(min(recibido_en)) OVER submission AS first_received,
  max(recibido_en) AS last_received
FROM all_cells
WHERE numero_columna = 4
GROUP BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, cidt
WINDOW submission AS (PARTITION BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad)
QUALIFY row_number() OVER (submission ORDER BY last_received DESC, cidt DESC NULLS LAST) = 1

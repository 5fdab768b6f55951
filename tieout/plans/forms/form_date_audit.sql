-- uses: all_cells, resolved_cells
SELECT
  codigo_formato,
  fecha_corte,
  numero_columna,
  count(*) AS n_cells,
  count(*) FILTER (trunc(valor) = 0) AS n_zero,
  count(own_date) AS n_valid,
  n_cells - n_zero - n_valid AS n_invalid,
  count(*) FILTER (own_date > fecha_corte) AS n_future,
  count(own_date) FILTER (own_date IS DISTINCT FROM opened) AS n_overridden,
  min(own_date) AS min_date,
  max(own_date) AS max_date
FROM resolved_cells
JOIN (SELECT row_no, own_date AS opened FROM all_cells WHERE numero_columna = 1) USING (row_no)
WHERE tipdat_nombre = 'FECHA'
GROUP BY codigo_formato, fecha_corte, numero_columna

-- uses: all_cells
SELECT
  recibido_en::DATE AS received_day,
  codigo_formato,
  count(DISTINCT row_no) AS n_rows,
  count(DISTINCT (fecha_corte, tipo_entidad, codigo_entidad)) AS n_submissions,
  count(DISTINCT row_no) FILTER (recibido_en::DATE > fecha_corte + 30) AS n_late,
  count(raw_text) - count(valor) AS n_rejected_cells
FROM all_cells
GROUP BY ALL

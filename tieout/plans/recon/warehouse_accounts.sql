-- The warehouse's balances under the extract's column names.
SELECT
  row_id,
  tie_fecha AS fecha_corte,
  formato,
  entidad,
  cuenta,
  try_cast(saldo::VARCHAR AS DECIMAL(29, 2)) AS saldo,
  cantidad::DECIMAL(29, 2) AS cantidad
FROM report_rows

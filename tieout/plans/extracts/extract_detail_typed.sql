-- uses: record_fields
SELECT
  record_id,
  dates[1] AS fecha_corte,
  try_cast(wholes[2] AS INT) AS formato,
  fields[3] AS entidad,
  fields[4] AS cuenta,
  amounts[5] AS saldo,
  amounts[6] AS cantidad
FROM record_fields
WHERE is_data AND extracto = 'detalle'

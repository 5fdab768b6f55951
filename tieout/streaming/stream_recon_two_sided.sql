-- uses: recon_status, extract_detail_typed, warehouse_accounts
WITH pairs AS (
  SELECT record_id, row_id, fecha_corte, diferencia, estado
  FROM recon_status
  JOIN extract_records USING (record_id)
  JOIN report_rows USING (row_id)
  WHERE cargado_en BETWEEN extraido_en - INTERVAL 240 HOUR AND extraido_en + INTERVAL 240 HOUR
)
FROM pairs
UNION ALL
SELECT record_id, NULL, fecha_corte, coalesce(saldo, 0), 'faltante'
FROM extract_detail_typed ANTI JOIN pairs USING (record_id)
UNION ALL
SELECT NULL, row_id, fecha_corte, -coalesce(saldo, 0),
  if(concat(formato, entidad, cuenta, saldo, cantidad) = '', 'faltante', 'sobrante')
FROM warehouse_accounts ANTI JOIN pairs USING (row_id)

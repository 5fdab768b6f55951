-- Pairs and unpaired rows with their largest difference, and their label if that is too large.
-- uses: extract_detail_typed, warehouse_accounts
SELECT
  record_id,
  row_id,
  fecha_corte,
  formato,
  entidad,
  cuenta,
  s.saldo,
  t.saldo AS saldo_az,
  s.cantidad,
  t.cantidad AS cantidad_az,
  (coalesce(s.saldo, 0) - coalesce(t.saldo, 0))::DECIMAL(38, 2) AS diferencia,
  CASE WHEN record_id NOTNULL AND row_id NOTNULL
       THEN greatest(abs(diferencia), abs(coalesce(s.cantidad, 0) - coalesce(t.cantidad, 0)))
  END AS worst,
  CASE
    WHEN concat(t.formato, t.entidad, t.cuenta, t.saldo, t.cantidad) = '' THEN 'faltante'
    WHEN t.formato NOTNULL AND s.formato ISNULL
      OR t.entidad NOTNULL AND s.entidad ISNULL
      OR t.cuenta NOTNULL AND s.cuenta ISNULL
      OR t.saldo NOTNULL AND s.saldo ISNULL
      OR t.cantidad NOTNULL AND s.cantidad ISNULL THEN 'sobrante'
    ELSE 'inconsistencia'
  END AS break_label
FROM extract_detail_typed s
FULL JOIN warehouse_accounts t USING (fecha_corte, formato, entidad, cuenta)

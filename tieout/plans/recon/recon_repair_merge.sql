-- uses: extract_detail_typed, warehouse_accounts
WITH winners AS (
  SELECT s.*
  FROM extract_detail_typed s JOIN extract_records USING (record_id)
  WHERE fecha_corte NOTNULL AND formato NOTNULL AND entidad NOTNULL AND cuenta NOTNULL
  QUALIFY row_number() OVER (
    PARTITION BY fecha_corte, formato, entidad, cuenta ORDER BY extraido_en DESC, record_id DESC
  ) = 1
), merged AS (
  SELECT
    row_id, fecha_corte, formato, entidad, cuenta,
    w.saldo, w.cantidad, t.saldo AS old_saldo, t.cantidad AS old_cantidad,
    CASE
      WHEN row_id ISNULL THEN 'inserted'
      WHEN abs(coalesce(w.saldo, 0) - coalesce(t.saldo, 0)) <= 0.10
       AND abs(coalesce(w.cantidad, 0) - coalesce(t.cantidad, 0)) <= 0.10 THEN 'kept'
      ELSE 'updated'
    END AS action
  FROM winners w LEFT JOIN warehouse_accounts t USING (fecha_corte, formato, entidad, cuenta)
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY row_id) = 1
)
SELECT
  row_id, fecha_corte, formato, entidad, cuenta,
  if(action = 'kept', old_saldo, saldo) AS saldo,
  if(action = 'kept', old_cantidad, cantidad) AS cantidad,
  action
FROM merged
UNION ALL
SELECT *, 'kept'
FROM warehouse_accounts
WHERE fecha_corte ISNULL OR formato ISNULL OR entidad ISNULL OR cuenta ISNULL
  OR fecha_corte NOT IN (SELECT fecha_corte FROM winners)

-- uses: extract_detail_typed, warehouse_accounts, recon_status
WITH early_source AS (
  SELECT s.* FROM extract_detail_typed s JOIN extract_records USING (record_id)
  WHERE extraido_en < TIMESTAMP '2025-01-15'
), early_target AS (
  SELECT t.* FROM warehouse_accounts t JOIN report_rows USING (row_id)
  WHERE cargado_en < TIMESTAMP '2025-01-15'
), early_rows AS (
  SELECT
    fecha_corte, formato, entidad, cuenta, record_id, row_id,
    concat(t.formato, t.entidad, t.cuenta, t.saldo, t.cantidad) = '' AS target_empty
  FROM early_source s FULL JOIN early_target t USING (fecha_corte, formato, entidad, cuenta)
), labels AS (
  SELECT
    e.fecha_corte, e.formato, e.entidad, e.cuenta,
    coalesce(r.estado, if(target_empty, 'faltante', 'sobrante')) AS earlier,
    NULL AS later
  FROM early_rows e LEFT JOIN recon_status r USING (record_id, row_id)
  UNION ALL
  SELECT fecha_corte, formato, entidad, cuenta, NULL, estado FROM recon_status
)
SELECT
  fecha_corte,
  formato,
  entidad,
  cuenta,
  string_agg(DISTINCT earlier, ',' ORDER BY earlier) AS state_before,
  string_agg(DISTINCT later, ',' ORDER BY later) AS state_after,
  CASE
    WHEN state_before ISNULL THEN 'new'
    WHEN state_after = 'correcto' THEN 'fixed'
    WHEN state_before = 'correcto' THEN 'broken'
    ELSE 'changed'
  END AS change
FROM labels
GROUP BY fecha_corte, formato, entidad, cuenta
HAVING state_before IS DISTINCT FROM state_after

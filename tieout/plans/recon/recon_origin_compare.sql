-- uses: record_fields, warehouse_accounts
WITH amounts AS (
  SELECT origen, dates[1] AS fecha_corte, fields[2] AS entidad, amounts[3] AS total
  FROM record_fields
  WHERE is_data AND extracto = 'totales' AND origen IN ('teradata', 'oracle')
  UNION ALL
  SELECT 'azure', fecha_corte, w.entidad, w.saldo
  FROM warehouse_accounts w JOIN report_rows USING (row_id)
  WHERE informe = 'PROVISIONES'
), totals AS (
  SELECT
    fecha_corte,
    entidad,
    sum(total) FILTER (origen = 'teradata') AS total_teradata,
    sum(total) FILTER (origen = 'oracle') AS total_oracle,
    sum(total) FILTER (origen = 'azure') AS total_azure,
    [abs(coalesce(total_oracle, 0) - coalesce(total_azure, 0)) <= 0.10,
     abs(coalesce(total_teradata, 0) - coalesce(total_azure, 0)) <= 0.10,
     abs(coalesce(total_teradata, 0) - coalesce(total_oracle, 0)) <= 0.10] AS agreeing
  FROM amounts
  WHERE fecha_corte NOTNULL AND entidad <> ''
  GROUP BY fecha_corte, entidad
)
SELECT
  * EXCLUDE (agreeing),
  CASE agreeing
    WHEN [true, true, true] THEN 'all_agree'
    WHEN [true, false, false] THEN 'teradata'
    WHEN [false, true, false] THEN 'oracle'
    WHEN [false, false, true] THEN 'azure'
    ELSE 'unclear'
  END AS verdict
FROM totals

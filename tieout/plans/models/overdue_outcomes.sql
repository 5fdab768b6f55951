-- Each series' overdue share on the day of the forecast, and three months later.
-- uses: row_numbers
SELECT
  codigo_formato, tipo_entidad, codigo_entidad, cod_unidad_captura, cod_subcuenta, consecutivo,
  sum(col[5]) FILTER (is_now) / sum(col[4]) FILTER (is_now) AS ratio_now,
  sum(col[5]) FILTER (is_later) / sum(col[4]) FILTER (is_later) AS actual
FROM (
  SELECT *, fecha_corte = '2024-09-30' AS is_now, fecha_corte = '2024-12-31' AS is_later
  FROM row_numbers
)
WHERE col[4] > 0 AND col[5] BETWEEN 0 AND col[4]
  AND cod_unidad_captura NOTNULL AND cod_subcuenta NOTNULL AND consecutivo NOTNULL
GROUP BY ALL
HAVING ratio_now NOTNULL

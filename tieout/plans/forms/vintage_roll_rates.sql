-- uses: vintage_lines
WITH monthly AS (
  SELECT
    codigo_formato, tipo_entidad, codigo_entidad, cod_unidad_captura, cod_subcuenta, consecutivo,
    last_day(fecha_corte) AS month_end,
    sum(balance) AS owed,
    sum(overdue) AS late
  FROM vintage_lines
  GROUP BY ALL
), banded AS (
  SELECT *, coalesce(list_max([p FOR p IN [1, 5, 10, 25] IF late * 100 >= owed * p]), 0) AS band
  FROM monthly
  WHERE owed > 0
), rolls AS (
  SELECT
    codigo_formato,
    b.month_end,
    a.band AS from_band,
    b.band AS to_band,
    count(*) AS n_series,
    sum(a.owed) AS balance
  FROM banded a
  JOIN banded b USING (
    codigo_formato, tipo_entidad, codigo_entidad, cod_unidad_captura, cod_subcuenta, consecutivo
  )
  WHERE b.month_end = last_day(a.month_end + 1)
  GROUP BY ALL
)
SELECT
  *,
  balance::DOUBLE / (sum(balance) OVER (PARTITION BY codigo_formato, month_end, from_band))::DOUBLE
    AS roll_rate
FROM rolls

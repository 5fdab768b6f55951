-- uses: both_sides
SELECT
  * EXCLUDE (identical),
  n_source = n_target AND abs(saldo - saldo_az) <= 0.10 AND abs(cantidad - cantidad_az) <= 0.10
    AS totals_agree,
  identical
FROM (
  SELECT
    fecha_corte,
    entidad,
    count(*) FILTER (in_source) AS n_source,
    count(*) FILTER (NOT in_source) AS n_target,
    coalesce(sum(b.saldo) FILTER (in_source), 0) AS saldo,
    coalesce(sum(b.saldo) FILTER (NOT in_source), 0) AS saldo_az,
    coalesce(sum(b.cantidad) FILTER (in_source), 0) AS cantidad,
    coalesce(sum(b.cantidad) FILTER (NOT in_source), 0) AS cantidad_az,
    list_sort(list(content) FILTER (in_source))
      IS NOT DISTINCT FROM list_sort(list(content) FILTER (NOT in_source)) AS identical
  FROM (SELECT *, struct_pack(formato, cuenta, saldo, cantidad) AS content FROM both_sides) b
  GROUP BY ALL
)

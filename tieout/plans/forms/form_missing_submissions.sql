WITH filers AS (
  SELECT
    codigo_formato, tipo_entidad, codigo_entidad,
    list(DISTINCT fecha_corte) AS filed,
    generate_series(
      date_trunc('month', min(fecha_corte))::TIMESTAMP,
      (SELECT max(fecha_corte) FROM form_rows)::TIMESTAMP,
      INTERVAL 1 MONTH
    ) AS months
  FROM form_rows
  GROUP BY codigo_formato, tipo_entidad, codigo_entidad
)
SELECT
  codigo_formato, tipo_entidad, codigo_entidad, missing_cut,
  list_max([d FOR d IN filed IF d < missing_cut]) AS last_filed,
  list_min([d FOR d IN filed IF d > missing_cut]) AS next_filed
FROM (SELECT *, last_day(unnest(months)) AS missing_cut FROM filers)
WHERE NOT list_contains([last_day(d) FOR d IN filed], missing_cut)

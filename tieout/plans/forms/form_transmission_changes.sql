-- uses: all_cells
WITH aged AS (
  SELECT *, dense_rank() OVER (
    PARTITION BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad
    ORDER BY received DESC, cidt DESC NULLS LAST
  ) AS age
  FROM (
    SELECT DISTINCT * EXCLUDE (row_no), max(recibido_en) OVER (
      PARTITION BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, cidt
    ) AS received
    FROM all_cells
  )
), resent AS (
  FROM aged
  QUALIFY max(age) OVER (PARTITION BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad) > 1
), figures AS (
  SELECT
    codigo_formato, fecha_corte, tipo_entidad, codigo_entidad,
    cod_unidad_captura, cod_subcuenta, consecutivo, numero_columna,
    sum(amount) FILTER (age = 1) AS newer,
    sum(amount) FILTER (age = 2) AS older
  FROM resent
  GROUP BY ALL
)
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, numero_columna,
  count(*) FILTER (older ISNULL) AS n_added,
  count(*) FILTER (newer ISNULL) AS n_removed,
  count(*) FILTER (newer <> older) AS n_changed,
  sum(coalesce(newer, 0) - coalesce(older, 0)) AS net_change
FROM figures
WHERE newer IS DISTINCT FROM older
GROUP BY ALL

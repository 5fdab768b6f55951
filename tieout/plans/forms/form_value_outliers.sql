-- uses: all_cells
WITH series AS (
  SELECT
    codigo_formato, tipo_entidad, codigo_entidad,
    cod_unidad_captura, cod_subcuenta, consecutivo, numero_columna,
    count(*) AS n,
    list_sort(list(amount)) AS amounts
  FROM all_cells
  WHERE numero_columna IN (4, 5) AND amount NOTNULL
  GROUP BY ALL
), centred AS (
  SELECT *, (amounts[(n + 1) // 2] + amounts[n // 2 + 1]) * 0.5 AS centre FROM series
), measured AS (
  SELECT *, (distances[(n + 1) // 2] + distances[n // 2 + 1]) * 0.5 AS unit
  FROM (SELECT *, list_sort([abs(a - centre) FOR a IN amounts]) AS distances FROM centred)
)
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, cidt,
  cod_unidad_captura, cod_subcuenta, consecutivo, numero_columna,
  amount AS valor,
  centre::DOUBLE AS median,
  unit::DOUBLE AS spread,
  (amount - centre)::DOUBLE / unit::DOUBLE AS score
FROM all_cells
JOIN measured USING (
  codigo_formato, tipo_entidad, codigo_entidad,
  cod_unidad_captura, cod_subcuenta, consecutivo, numero_columna
)
WHERE n >= 6 AND unit > 0 AND abs(amount - centre) > 10 * unit

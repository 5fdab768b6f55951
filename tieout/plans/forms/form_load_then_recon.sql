-- uses: all_cells, facts_after_load
WITH reported AS (
  SELECT
    codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, sum(amount) AS saldo, count(*) AS n
  FROM all_cells
  WHERE numero_columna = 4 AND valor NOTNULL
  GROUP BY ALL
), kept AS (
  SELECT
    for_codigo AS codigo_formato,
    fcsc_fecha_balance AS fecha_corte,
    ent_tipo AS tipo_entidad,
    ent_entidad AS codigo_entidad,
    sum(try_cast(fcsc_columna_valor::VARCHAR AS DECIMAL(29, 2))) AS saldo_az,
    count(*) AS n_az
  FROM facts_after_load
  JOIN form_columns ON col_id = fcsc_col_id
  JOIN form_versions ON for_id = fcsc_for_id
  JOIN entities ON ent_id = fcsc_ent_id
  WHERE col_codigo = 4 AND fcsc_fecha_balance IN (SELECT r.fecha_corte FROM form_rows r)
  GROUP BY ALL
)
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, saldo, saldo_az, n, n_az,
  CASE
    WHEN n_az ISNULL THEN 'faltante'
    WHEN n ISNULL THEN 'sobrante'
    WHEN n = n_az AND abs(coalesce(saldo, 0) - coalesce(saldo_az, 0)) <= 0.10 THEN 'correcto'
    ELSE 'inconsistencia'
  END AS estado
FROM reported FULL JOIN kept USING (codigo_formato, fecha_corte, tipo_entidad, codigo_entidad)

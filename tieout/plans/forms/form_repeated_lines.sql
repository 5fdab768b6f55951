SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad,
  cod_unidad_captura, cod_subcuenta, consecutivo,
  count(*) AS n_rows,
  count(DISTINCT [cidt]) AS n_cidt,
  count(DISTINCT cells) AS n_variants,
  CASE
    WHEN max(variants_sent_together) > 1 THEN 'conflict'
    WHEN count(DISTINCT [cidt]) > 1 THEN 'resent'
    ELSE 'copy'
  END AS kind
FROM (
  SELECT
    *,
    [col1, col2, col3, col4, col5, col6, col7, col8, col9, col10, col11, col12] AS cells,
    count(DISTINCT cells) OVER (
      PARTITION BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad,
        cod_unidad_captura, cod_subcuenta, consecutivo, cidt
    ) AS variants_sent_together
  FROM form_rows
  WHERE cod_unidad_captura NOTNULL AND cod_subcuenta NOTNULL AND consecutivo NOTNULL
)
GROUP BY ALL
HAVING n_rows > 1

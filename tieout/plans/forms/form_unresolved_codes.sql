-- uses: resolved_cells, unversioned_cells
WITH misses AS (
  SELECT 'version' AS missing, NULL::BIGINT AS code_a, NULL::BIGINT AS code_b, *
  FROM unversioned_cells
  UNION ALL BY NAME
  SELECT 'entity' AS missing, tipo_entidad AS code_a, codigo_entidad AS code_b, *
  FROM resolved_cells WHERE ent_id ISNULL
  UNION ALL BY NAME
  SELECT 'column' AS missing, numero_columna AS code_a, *
  FROM resolved_cells WHERE col_id ISNULL
  UNION ALL BY NAME
  SELECT 'unit' AS missing, cod_unidad_captura AS code_a, *
  FROM resolved_cells WHERE uca_id ISNULL
  UNION ALL BY NAME
  SELECT 'line' AS missing, cod_unidad_captura AS code_a, cod_subcuenta AS code_b, *
  FROM resolved_cells WHERE uca_id NOTNULL AND rgl_id ISNULL
  UNION ALL BY NAME
  SELECT 'type' AS missing, cod_unidad_captura AS code_a, numero_columna AS code_b, *
  FROM resolved_cells WHERE uca_id NOTNULL AND col_id NOTNULL
    AND coalesce(tipdat_nombre, '') NOT IN ('VALOR', 'NUMERO', 'FECHA', 'DESCRIPCION')
)
SELECT
  codigo_formato, fecha_corte, missing, code_a, code_b,
  count(*) AS n_cells,
  count(DISTINCT (tipo_entidad, codigo_entidad)) AS n_entities
FROM misses
GROUP BY ALL

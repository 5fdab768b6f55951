WITH ranges (dimension, member, desde, hasta) AS (
  SELECT 'form_versions', for_codigo, for_fecha_desde, for_fecha_hasta FROM form_versions
  UNION ALL
  SELECT 'form_columns', col_for_id || '/' || col_codigo, col_fecha_desde, col_fecha_hasta
  FROM form_columns
  UNION ALL
  SELECT 'capture_units', uca_for_id || '/' || uca_codigo, uca_fecha_desde, uca_fecha_hasta
  FROM capture_units
  UNION ALL
  SELECT 'form_lines', rgl_for_id || '/' || rgl_uca_id || '/' || rgl_codigo,
    rgl_fecha_desde, rgl_fecha_hasta
  FROM form_lines
  UNION ALL
  SELECT 'unit_column_types', relucacol_uca_id || '/' || relucacol_col_id,
    relucacol_fecha_desde, relucacol_fecha_hasta
  FROM unit_column_types
), sound AS (
  SELECT *, max(hasta) OVER (
    PARTITION BY dimension, member ORDER BY desde, hasta
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS reach
  FROM ranges
  WHERE desde <= hasta
)
SELECT dimension, member, desde, hasta, if(desde <= reach, 'overlap', 'gap') AS issue, reach
FROM sound
WHERE desde <> reach + 1
UNION ALL
SELECT *, 'open', NULL FROM ranges WHERE desde ISNULL OR hasta ISNULL
UNION ALL
SELECT *, 'backwards', NULL FROM ranges WHERE desde > hasta

WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY f) AS fact_no FROM form_facts f
), candidates AS (
  SELECT
    f.*, v.for_id, c.col_id, u.uca_id, l.rgl_id,
    v.for_id = fcsc_for_id
      AND (fcsc_col_id ISNULL
        OR fcsc_fecha_balance BETWEEN old_c.col_fecha_desde AND old_c.col_fecha_hasta)
      AND (fcsc_uca_id ISNULL
        OR fcsc_fecha_balance BETWEEN old_u.uca_fecha_desde AND old_u.uca_fecha_hasta)
      AND (fcsc_rgl_id ISNULL
        OR fcsc_fecha_balance BETWEEN old_l.rgl_fecha_desde AND old_l.rgl_fecha_hasta) AS in_force
  FROM numbered f
  JOIN form_versions old_v ON old_v.for_id = fcsc_for_id
  LEFT JOIN form_columns old_c ON old_c.col_id = fcsc_col_id
  LEFT JOIN capture_units old_u ON old_u.uca_id = fcsc_uca_id
  LEFT JOIN form_lines old_l ON old_l.rgl_id = fcsc_rgl_id
  JOIN form_versions v ON v.for_codigo = old_v.for_codigo
    AND fcsc_fecha_balance BETWEEN v.for_fecha_desde AND v.for_fecha_hasta
  LEFT JOIN form_columns c ON c.col_for_id = v.for_id AND c.col_codigo = old_c.col_codigo
    AND fcsc_fecha_balance BETWEEN c.col_fecha_desde AND c.col_fecha_hasta
  LEFT JOIN capture_units u ON u.uca_for_id = v.for_id AND u.uca_codigo = old_u.uca_codigo
    AND fcsc_fecha_balance BETWEEN u.uca_fecha_desde AND u.uca_fecha_hasta
  LEFT JOIN form_lines l ON l.rgl_for_id = v.for_id AND l.rgl_uca_id = u.uca_id
    AND l.rgl_codigo = old_l.rgl_codigo
    AND fcsc_fecha_balance BETWEEN l.rgl_fecha_desde AND l.rgl_fecha_hasta
  WHERE v.for_id = fcsc_for_id
    OR (fcsc_fecha_balance BETWEEN old_v.for_fecha_desde AND old_v.for_fecha_hasta) IS NOT TRUE
  QUALIFY count(*) OVER (PARTITION BY fact_no) = 1
), relinked AS (
  FROM candidates
  WHERE in_force IS NOT TRUE
    AND (fcsc_col_id ISNULL OR col_id NOTNULL)
    AND (fcsc_uca_id ISNULL OR uca_id NOTNULL)
    AND (fcsc_rgl_id ISNULL OR rgl_id NOTNULL)
)
SELECT * EXCLUDE (fact_no) FROM numbered ANTI JOIN relinked USING (fact_no)
UNION ALL
SELECT * EXCLUDE (fact_no, for_id, col_id, uca_id, rgl_id, in_force) REPLACE (
  for_id AS fcsc_for_id,
  col_id AS fcsc_col_id,
  uca_id AS fcsc_uca_id,
  rgl_id AS fcsc_rgl_id,
  1743500000 AS sk_lote_upd
)
FROM relinked

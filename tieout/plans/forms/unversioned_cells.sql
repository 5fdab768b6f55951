-- The numeric cells for which no form version is valid.
-- uses: all_cells
SELECT *
FROM all_cells
ANTI JOIN form_versions ON for_codigo = codigo_formato
  AND fecha_corte BETWEEN for_fecha_desde AND for_fecha_hasta
WHERE valor NOTNULL

-- uses: all_cells, unversioned_cells, form_typed_facts
WITH cells AS (
  SELECT
    codigo_formato, fecha_corte, tipo_entidad, codigo_entidad,
    count(DISTINCT row_no) AS n_rows,
    count(*) - count(raw_text) AS n_null,
    count(raw_text) - count(valor) AS n_rejected,
    count(valor) AS n_cells
  FROM all_cells
  GROUP BY ALL
), dropped AS (
  SELECT codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, count(*) AS n
  FROM unversioned_cells
  GROUP BY ALL
), facts AS (
  SELECT
    codigo_formato, fcsc_fecha_balance AS fecha_corte, tipo_entidad, codigo_entidad,
    count(*) AS n,
    count(*) FILTER (
      concat(fcsc_columna_valor, fcsc_columna_numero, fcsc_columna_fecha, fcsc_columna_desc) = ''
    ) AS valueless
  FROM form_typed_facts
  GROUP BY ALL
)
SELECT
  cells.*,
  coalesce(dropped.n, 0) AS n_dropped,
  coalesce(facts.n, 0) AS n_facts,
  coalesce(valueless, 0) AS n_valueless,
  n_facts - n_cells + n_dropped AS n_extra
FROM cells
LEFT JOIN dropped USING (codigo_formato, fecha_corte, tipo_entidad, codigo_entidad)
LEFT JOIN facts USING (codigo_formato, fecha_corte, tipo_entidad, codigo_entidad)

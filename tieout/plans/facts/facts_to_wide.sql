SELECT
  fcsc_for_id, fcsc_ent_id, fcsc_uca_id, fcsc_rgl_id, fcsc_fecha_balance,
  sum(figure) FILTER (col_codigo = 1) AS col1,
  sum(figure) FILTER (col_codigo = 2) AS col2,
  sum(figure) FILTER (col_codigo = 3) AS col3,
  sum(figure) FILTER (col_codigo = 4) AS col4,
  sum(figure) FILTER (col_codigo = 5) AS col5,
  sum(figure) FILTER (col_codigo = 6) AS col6,
  sum(figure) FILTER (col_codigo = 7) AS col7,
  sum(figure) FILTER (col_codigo = 8) AS col8,
  sum(figure) FILTER (col_codigo = 9) AS col9,
  sum(figure) FILTER (col_codigo = 10) AS col10,
  sum(figure) FILTER (col_codigo = 11) AS col11,
  sum(figure) FILTER (col_codigo = 12) AS col12,
  min(fcsc_columna_fecha) AS first_date,
  count(*) AS n_facts,
  count(*) - count(*) FILTER (col_codigo BETWEEN 1 AND 12) AS n_unplaced
FROM (
  SELECT
    *,
    coalesce(try_cast(fcsc_columna_valor::VARCHAR AS DECIMAL(29, 2)), fcsc_columna_numero) AS figure
  FROM form_facts LEFT JOIN form_columns ON col_id = fcsc_col_id
)
GROUP BY ALL

-- uses: all_cells
WITH lines AS (
  SELECT
    codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, row_no,
    list(valor ORDER BY numero_columna) AS col,
    max(own_date) FILTER (numero_columna = 1) AS opened
  FROM all_cells
  GROUP BY ALL
), judged AS (
  SELECT
    * EXCLUDE (row_no, col, opened),
    opened <= fecha_corte AS opened_by_cut_date,
    col[2] >= 0 AND col[2] = trunc(col[2]) AS loans_are_a_count,
    col[4] <= col[3] AS balance_within_lent,
    col[4] >= 0 AS balance_not_negative,
    col[5] <= col[4] AS overdue_within_balance,
    col[6] <= col[2] AS overdue_loans_within_loans,
    col[7] <= col[4] AS provisions_within_balance
  FROM lines
)
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, check_name,
  count(*) AS n_checked,
  count(*) FILTER (NOT passed) AS n_failed
FROM (
  UNPIVOT judged
  ON COLUMNS(* EXCLUDE (codigo_formato, fecha_corte, tipo_entidad, codigo_entidad))
  INTO NAME check_name VALUE passed
)
GROUP BY ALL
HAVING n_failed > 0

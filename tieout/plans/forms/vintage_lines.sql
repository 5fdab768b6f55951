-- The lines of the latest transmissions that report a whole vintage, with its cohort and age.
-- uses: all_cells
WITH lines AS (
  SELECT
    * EXCLUDE (numero_columna, raw_text, valor, amount, own_date, row_no),
    max(own_date) FILTER (numero_columna = 1) AS opened,
    bool_and(valor NOTNULL) FILTER (numero_columna IN (3, 4, 5)) AS has_figures,
    max(amount) FILTER (numero_columna = 3) AS lent,
    max(amount) FILTER (numero_columna = 4) AS balance,
    max(amount) FILTER (numero_columna = 5) AS overdue
  FROM all_cells
  GROUP BY ALL
), latest AS (
  FROM lines
  QUALIFY cidt IS NOT DISTINCT FROM first_value(cidt) OVER (
    PARTITION BY codigo_formato, fecha_corte, tipo_entidad, codigo_entidad
    ORDER BY recibido_en DESC, cidt DESC NULLS LAST
  )
)
SELECT
  *,
  date_trunc('month', opened)::DATE AS cohort,
  date_diff('month', cohort, date_trunc('month', fecha_corte))::INT AS age_months
FROM latest
WHERE opened <= fecha_corte AND has_figures

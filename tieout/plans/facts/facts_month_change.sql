WITH totals AS (
  SELECT
    for_codigo,
    fcsc_ent_id,
    col_codigo,
    last_day(fcsc_fecha_balance) AS month_end,
    sum(try_cast(fcsc_columna_valor::VARCHAR AS DECIMAL(29, 2))) AS total
  FROM form_facts
  JOIN form_versions ON for_id = fcsc_for_id
  JOIN form_columns ON col_id = fcsc_col_id
  WHERE fcsc_ent_id NOTNULL
  GROUP BY ALL
  HAVING total NOTNULL
)
SELECT
  t.*,
  p.total AS previous,
  t.total - p.total AS change,
  change::DOUBLE / nullif(abs(p.total), 0)::DOUBLE AS change_ratio
FROM totals t
LEFT JOIN totals p ON p.for_codigo = t.for_codigo AND p.fcsc_ent_id = t.fcsc_ent_id
  AND p.col_codigo = t.col_codigo AND last_day(p.month_end + 1) = t.month_end

-- uses: recon_status
WITH dated AS (
  SELECT
    *,
    date_diff('month', DATE '2000-01-01', date_trunc('month', fecha_corte)) AS month_no,
    max(month_no) OVER (PARTITION BY formato, entidad, cuenta) AS last_month_no
  FROM recon_status
  WHERE fecha_corte NOTNULL AND formato NOTNULL AND entidad NOTNULL AND cuenta NOTNULL
), breaks AS (
  SELECT
    *,
    month_no - dense_rank() OVER (PARTITION BY formato, entidad, cuenta ORDER BY month_no)
      AS stretch
  FROM dated
  WHERE estado <> 'correcto'
)
SELECT
  formato,
  entidad,
  cuenta,
  min(fecha_corte) AS first_cut,
  max(fecha_corte) AS last_cut,
  count(DISTINCT month_no)::INT AS n_months,
  count(*) AS n_breaks,
  sum(abs(diferencia)) AS abs_diferencia,
  max(month_no) = max(last_month_no) AS still_open
FROM breaks
GROUP BY formato, entidad, cuenta, stretch

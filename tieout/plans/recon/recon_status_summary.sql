-- uses: recon_status
SELECT
  (2 - grouping(fecha_corte) - grouping(formato))::INT AS level,
  fecha_corte,
  formato,
  count(*) AS n_rows,
  count(*) FILTER (estado = 'correcto') AS n_correcto,
  count(*) FILTER (estado = 'inconsistencia') AS n_inconsistencia,
  count(*) FILTER (estado = 'faltante') AS n_faltante,
  count(*) FILTER (estado = 'sobrante') AS n_sobrante,
  coalesce(sum(diferencia) FILTER (estado <> 'correcto'), 0) AS net_diferencia,
  coalesce(sum(abs(diferencia)) FILTER (estado <> 'correcto'), 0) AS abs_diferencia,
  n_correcto / nullif(n_rows, 0) AS share_correcto
FROM recon_status
GROUP BY ROLLUP (fecha_corte, formato)

-- uses: recon_status
SELECT
  s.record_id,
  t.row_id,
  s.fecha_corte,
  t.fecha_corte AS fecha_corte_az,
  date_diff('month', date_trunc('month', s.fecha_corte), date_trunc('month', t.fecha_corte))::INT
    AS months_shifted
FROM (FROM recon_status WHERE row_id ISNULL) s
JOIN (FROM recon_status WHERE record_id ISNULL) t USING (formato, entidad, cuenta)
WHERE abs(months_shifted) BETWEEN 1 AND 3
  AND abs(coalesce(s.saldo, 0) - coalesce(t.saldo_az, 0)) <= 0.10
  AND abs(coalesce(s.cantidad, 0) - coalesce(t.cantidad_az, 0)) <= 0.10
QUALIFY row_number() OVER (
  PARTITION BY s.record_id ORDER BY abs(months_shifted), t.fecha_corte DESC, t.row_id
) = 1

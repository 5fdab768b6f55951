-- uses: recon_status
SELECT
  s.record_id,
  list(t.row_id ORDER BY t.row_id) AS row_ids,
  s.saldo,
  sum(t.saldo_az) AS saldo_az,
  abs(coalesce(s.saldo, 0) - coalesce(sum(t.saldo_az), 0)) <= 0.10 AS explained
FROM (FROM recon_status WHERE row_id ISNULL) s
JOIN (FROM recon_status WHERE record_id ISNULL) t USING (fecha_corte, formato, entidad)
WHERE starts_with(t.cuenta, s.cuenta)
  AND regexp_full_match(substr(t.cuenta, length(s.cuenta) + 1), ' /\d+')
GROUP BY s.record_id, s.saldo
HAVING count(*) >= 2

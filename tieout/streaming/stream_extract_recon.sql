-- uses: recon_status
SELECT
  file_name,
  count(DISTINCT record_id) AS n_records,
  count(*) FILTER (estado = 'correcto') AS n_correcto,
  count(*) FILTER (estado = 'inconsistencia') AS n_inconsistencia,
  count(*) FILTER (estado = 'faltante') AS n_faltante,
  count(*) FILTER (estado = 'sobrante') AS n_sobrante,
  coalesce(sum(abs(diferencia)) FILTER (estado <> 'correcto'), 0) AS abs_diferencia,
  bool_and(estado = 'correcto') AS passed
FROM recon_status JOIN extract_records USING (record_id)
GROUP BY ALL

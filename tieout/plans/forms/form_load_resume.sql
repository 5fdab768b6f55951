-- uses: form_load_balance
SELECT
  codigo_formato,
  fecha_corte,
  tipo_entidad,
  codigo_entidad,
  'Successful' AS status,
  if(fecha_corte < DATE '2024-07-31', 1, 2) AS attempt,
  (fecha_corte = DATE '2024-07-31')::BIGINT AS n_failed,
  n_facts
FROM form_load_balance

-- uses: recon_status
SELECT
  fecha_corte,
  formato,
  (row_number() OVER ranking)::INT AS place,
  record_id,
  row_id,
  entidad,
  cuenta,
  estado,
  diferencia,
  (sum(abs(diferencia)) OVER ranking)::DOUBLE
    / (sum(abs(diferencia)) OVER (PARTITION BY fecha_corte, formato))::DOUBLE AS running_share
FROM recon_status
WHERE estado <> 'correcto' AND diferencia <> 0
WINDOW ranking AS (
  PARTITION BY fecha_corte, formato
  ORDER BY abs(diferencia) DESC, record_id NULLS LAST, row_id NULLS LAST
)
QUALIFY place <= 10

-- uses: both_sides
WITH placed AS (
  SELECT
    *,
    dense_rank() OVER (ORDER BY fecha_corte, formato, nullif(entidad, ''), nullif(cuenta, ''))
      AS key_no,
    row_number() OVER (
      PARTITION BY in_source, fecha_corte, formato, nullif(entidad, ''), nullif(cuenta, '')
      ORDER BY saldo NULLS FIRST, cantidad NULLS FIRST, id
    ) AS place
  FROM both_sides
)
SELECT
  s.id AS record_id,
  t.id AS row_id,
  (coalesce(s.saldo, 0) - coalesce(t.saldo, 0))::DECIMAL(38, 2) AS diferencia,
  CASE
    WHEN t.id ISNULL THEN 'faltante'
    WHEN s.id ISNULL THEN 'sobrante'
    WHEN abs(diferencia) <= 0.10 AND abs(coalesce(s.cantidad, 0) - coalesce(t.cantidad, 0)) <= 0.10
      THEN 'correcto'
    ELSE 'inconsistencia'
  END AS estado
FROM (FROM placed WHERE in_source) s
FULL JOIN (FROM placed WHERE NOT in_source) t USING (key_no, place)

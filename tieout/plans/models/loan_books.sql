-- The two features by which entities are grouped.
-- uses: row_numbers
SELECT
  tipo_entidad,
  codigo_entidad,
  avg(ln(col[3] / col[2])) AS loan_size,
  avg(col[5] / col[4]) AS overdue_ratio
FROM row_numbers
WHERE col[2] > 0 AND col[3] > 0 AND col[4] > 0 AND col[5] BETWEEN 0 AND col[4]
GROUP BY ALL

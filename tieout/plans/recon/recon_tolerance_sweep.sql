-- uses: account_pairs
SELECT
  tolerancia,
  formato,
  count(*) FILTER (estado = 'correcto') AS n_correcto,
  count(*) FILTER (estado = 'inconsistencia') AS n_inconsistencia,
  count(*) FILTER (estado = 'faltante') AS n_faltante,
  count(*) FILTER (estado = 'sobrante') AS n_sobrante
FROM (
  SELECT *, if(worst <= tolerancia, 'correcto', break_label) AS estado
  FROM (SELECT *, unnest([0, 0.01, 0.10, 1, 100])::DECIMAL(29, 2) AS tolerancia FROM account_pairs)
)
GROUP BY ALL

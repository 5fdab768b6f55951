-- uses: vintage_lines
SELECT
  codigo_formato,
  cohort,
  age_months,
  count(*) AS n_lines,
  count(DISTINCT (tipo_entidad, codigo_entidad)) AS n_entities,
  sum(l.lent) AS lent,
  sum(l.balance) AS balance,
  sum(l.overdue) AS overdue,
  sum(l.overdue)::DOUBLE / nullif(sum(l.balance), 0)::DOUBLE AS overdue_ratio,
  sum(l.balance)::DOUBLE / nullif(sum(l.lent), 0)::DOUBLE AS outstanding_ratio
FROM vintage_lines l
GROUP BY ALL

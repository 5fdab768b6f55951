-- uses: record_fields, header_widths
SELECT
  origen,
  id_parametro,
  n::INT AS field_no,
  count(*) - count(fields[n]) AS n_null,
  count(fields[n]) AS n_values,
  count(wholes[n]) AS n_whole,
  count(numbers[n]) AS n_number,
  count(dates[n]) AS n_date,
  CASE n_values
    WHEN 0 THEN 'string'
    WHEN n_whole THEN 'bigint'
    WHEN n_number THEN 'decimal(29,2)'
    WHEN n_date THEN 'date'
    ELSE 'string'
  END AS inferred
FROM (
  SELECT *, unnest(generate_series(1, width)) AS n
  FROM record_fields JOIN header_widths USING (origen, id_parametro, file_name)
  WHERE is_data
)
GROUP BY origen, id_parametro, n

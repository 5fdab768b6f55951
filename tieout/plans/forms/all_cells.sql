-- Every cell of every form row with its text, its number, its amount and its packed date.
SELECT
  *,
  CASE WHEN regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(raw_text AS DOUBLE))
       THEN try_cast(raw_text AS DOUBLE) END AS valor,
  try_cast(valor::VARCHAR AS DECIMAL(29, 2)) AS amount,
  CASE WHEN valor >= 0 AND valor < 1e8 AND trunc(valor) % 10000 > 0
       THEN try_strptime(lpad(try_cast(trunc(valor) AS INT)::VARCHAR, 8, '0'), '%d%m%Y')::DATE
  END AS own_date
FROM (
  SELECT
    *,
    unnest(generate_series(1, 12))::INT AS numero_columna,
    unnest([col1, col2, col3, col4, col5, col6, col7, col8, col9, col10, col11, col12]) AS raw_text
  FROM (SELECT *, row_number() OVER (ORDER BY r) AS row_no FROM form_rows r)
)

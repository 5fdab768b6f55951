-- Every extract record with its fields, and each field as a date, a whole number and an amount.
SELECT
  *,
  [CASE WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d( \d?\d:\d\d.*)?') AND f NOT LIKE '0000%'
        THEN try_cast(f[:10] AS DATE) END FOR f IN fields] AS dates,
  [CASE WHEN regexp_full_match(f, ' *[+-]?\d+ *')
        THEN try_cast(trim(f) AS BIGINT) END FOR f IN fields] AS wholes,
  [CASE WHEN regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         AND isfinite(try_cast(f AS DOUBLE))
        THEN trim(f) END FOR f IN fields] AS numbers,
  [try_cast(n AS DECIMAL(29, 2)) FOR n IN numbers] AS amounts
FROM (
  SELECT
    *,
    line_no > 0 AND coalesce(csv_text, '') <> '' AS is_data,
    [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
     FOR f IN regexp_extract_all(',' || csv_text, ',("(?:\\"|[^"])*"|[^,]*)', 1)] AS fields
  FROM extract_records
)

SELECT
  record_id,
  origen,
  id_parametro,
  file_name,
  extraido_en AS first_seen,
  max(extraido_en) OVER copies AS last_seen,
  count(*) OVER copies AS n_copies
FROM extract_records
WHERE line_no > 0 AND csv_text <> ''
WINDOW copies AS (PARTITION BY origen, id_parametro, csv_text)
QUALIFY row_number() OVER (copies ORDER BY extraido_en, record_id) = 1

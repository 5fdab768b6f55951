-- uses: record_fields, header_widths
SELECT
  record_id,
  file_name,
  line_no,
  CASE WHEN NOT is_data THEN 'empty' ELSE concat_ws(
    ',',
    CASE WHEN len(fields) IS DISTINCT FROM width THEN 'width' END,
    CASE WHEN dates[1] IS NULL THEN 'date' END,
    CASE WHEN extracto = 'detalle' AND fields[2] NOTNULL AND try_cast(wholes[2] AS INT) IS NULL
         THEN 'formato' END,
    CASE WHEN extracto = 'detalle' AND fields[5] NOTNULL AND amounts[5] IS NULL THEN 'saldo' END,
    CASE WHEN extracto = 'detalle' AND fields[6] NOTNULL AND amounts[6] IS NULL THEN 'cantidad' END
  ) END AS reasons,
  csv_text
FROM record_fields LEFT JOIN header_widths USING (origen, id_parametro, file_name)
WHERE line_no > 0 AND reasons <> ''

-- The number of fields in each file's header.
-- uses: record_fields
SELECT origen, id_parametro, file_name, arg_min(len(fields), record_id) AS width
FROM record_fields
WHERE line_no = 0 AND csv_text <> ''
GROUP BY ALL

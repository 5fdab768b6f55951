-- uses: record_fields, header_widths
SELECT origen, id_parametro, file_name, list_resize(fields, width) AS fields
FROM record_fields JOIN header_widths USING (origen, id_parametro, file_name)
WHERE is_data

-- uses: all_cells
SELECT
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad, cidt,
  cod_unidad_captura, cod_subcuenta, consecutivo, numero_columna, raw_text,
  CASE
    WHEN regexp_full_match(raw_text, ' *') THEN 'blank'
    WHEN regexp_matches(raw_text, '[0-9]') THEN 'malformed'
    ELSE 'text'
  END AS reason
FROM all_cells
WHERE raw_text NOTNULL AND valor ISNULL

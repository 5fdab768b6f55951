-- uses: all_cells, resolved_cells
SELECT
  codigo_formato,
  tipo_entidad,
  codigo_entidad,
  c.cidt,
  for_id AS fcsc_for_id,
  ent_id AS fcsc_ent_id,
  col_id AS fcsc_col_id,
  uca_id AS fcsc_uca_id,
  rgl_id AS fcsc_rgl_id,
  fecha_corte AS fcsc_fecha_balance,
  CASE WHEN tipdat_nombre = 'VALOR' THEN c.valor END AS fcsc_columna_valor,
  CASE WHEN tipdat_nombre = 'NUMERO' THEN try_cast(trunc(c.valor) AS INT) END
    AS fcsc_columna_numero,
  CASE WHEN tipdat_nombre = 'FECHA' AND trunc(c.valor) <> 0 THEN partner.own_date END
    AS fcsc_columna_fecha,
  CASE
    WHEN tipdat_nombre IS DISTINCT FROM 'DESCRIPCION' THEN NULL
    WHEN c.valor = 0 OR abs(c.valor) >= 0.001 AND abs(c.valor) < 1e7 THEN c.valor::VARCHAR
    ELSE regexp_replace(
      [t FOR t IN [printf('%.' || n || 'e', c.valor) FOR n IN range(1, 17)]
       IF t::DOUBLE = c.valor][1],
      'e\+?(-?)0*', 'E\1'
    )
  END AS fcsc_columna_desc
FROM resolved_cells c
LEFT JOIN (FROM all_cells WHERE numero_columna = 1) partner USING (
  codigo_formato, fecha_corte, tipo_entidad, codigo_entidad,
  cod_unidad_captura, cod_subcuenta, consecutivo
)

-- uses: batch_owners
SELECT f.* REPLACE (
  coalesce(fcsc_ent_id, ent_id) AS fcsc_ent_id,
  if(fcsc_ent_id ISNULL AND ent_id NOTNULL, 1743500000, sk_lote_upd) AS sk_lote_upd
)
FROM form_facts f
LEFT JOIN batch_owners USING (sk_lote, fcsc_fecha_balance)
LEFT JOIN (FROM entities QUALIFY count(*) OVER (PARTITION BY ent_tipo, ent_entidad) = 1)
  ON ent_tipo = tipo_entidad AND ent_entidad = codigo_entidad

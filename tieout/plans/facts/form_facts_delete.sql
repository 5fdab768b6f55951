SELECT *
FROM form_facts
WHERE NOT EXISTS (
  FROM form_rows
  JOIN form_versions ON for_codigo = codigo_formato
  JOIN entities ON ent_tipo = tipo_entidad AND ent_entidad = codigo_entidad
  WHERE for_id = fcsc_for_id AND ent_id = fcsc_ent_id AND fecha_corte = fcsc_fecha_balance
)

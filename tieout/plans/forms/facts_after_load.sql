-- The fact table after loading all waiting forms, with -1 for every newly registered batch id.
-- uses: form_facts_delete, new_facts, registered_batches, shared_batches
WITH added AS (
  SELECT * EXCLUDE (codigo_formato, tipo_entidad, codigo_entidad) FROM new_facts
), kept AS (
  FROM form_facts_delete f
  WHERE fcsc_ent_id NOTNULL OR NOT EXISTS (
    FROM form_rows r
    JOIN registered_batches b USING (fecha_corte, tipo_entidad, codigo_entidad)
    JOIN form_versions ON for_codigo = codigo_formato
    ANTI JOIN shared_batches s ON s.sk_lote = registered_lote AND s.fcsc_fecha_balance = fecha_corte
    WHERE b.cidt IS NOT DISTINCT FROM r.cidt AND registered_lote = f.sk_lote
      AND for_id = f.fcsc_for_id AND fecha_corte = f.fcsc_fecha_balance
  )
)
(FROM kept EXCEPT ALL FROM added)
UNION ALL
FROM added

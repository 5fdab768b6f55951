-- uses: batch_owners
SELECT
  fcsc_for_id, fcsc_fecha_balance, sk_lote, tipo_entidad, codigo_entidad, kept_lote,
  count(*) AS n_removed
FROM (
  SELECT *, first_value(sk_lote) OVER (
    PARTITION BY fcsc_for_id, fcsc_fecha_balance, tipo_entidad, codigo_entidad
    ORDER BY run_at DESC, sk_lote DESC
  ) AS kept_lote
  FROM form_facts JOIN batch_owners USING (sk_lote, fcsc_fecha_balance)
)
WHERE sk_lote <> kept_lote
GROUP BY ALL

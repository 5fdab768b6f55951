-- Batch ids that the register gives to several entities on one cut date.
SELECT sk_lote, fecha_corte AS fcsc_fecha_balance
FROM batch_register
WHERE n_proceso = 8
GROUP BY ALL
HAVING count(DISTINCT (tipo_entidad, codigo_entidad)) > 1

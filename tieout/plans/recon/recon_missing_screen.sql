-- uses: recon_status
SELECT record_id, fecha_corte, formato, entidad, cuenta
FROM recon_status
WHERE row_id ISNULL

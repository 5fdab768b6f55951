-- uses: recon_status
WITH measures (record_id, row_id, measure, source_value, target_value) AS (
  SELECT record_id, row_id, 'saldo', saldo, saldo_az FROM recon_status
  UNION ALL
  SELECT record_id, row_id, 'cantidad', cantidad, cantidad_az FROM recon_status
)
SELECT
  *,
  (coalesce(source_value, 0) - coalesce(target_value, 0))::DECIMAL(38, 2) AS difference,
  CASE
    WHEN source_value ISNULL THEN 'source_null'
    WHEN target_value ISNULL THEN 'target_null'
    WHEN source_value = -target_value THEN 'sign'
    WHEN source_value = 1000 * target_value OR target_value = 1000 * source_value THEN 'scale'
    WHEN target_value = round(source_value) THEN 'rounded'
    ELSE 'other'
  END AS cause
FROM measures
WHERE record_id NOTNULL AND row_id NOTNULL AND abs(difference) > 0.10

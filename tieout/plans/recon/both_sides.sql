-- The rows of source and target in one list.
-- uses: extract_detail_typed, warehouse_accounts
SELECT true AS in_source, record_id AS id, * EXCLUDE (record_id) FROM extract_detail_typed
UNION ALL
SELECT false, * FROM warehouse_accounts

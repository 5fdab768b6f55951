-- uses: form_facts_delete, form_typed_facts
WITH replaced AS (
  SELECT *
  FROM (FROM form_facts EXCEPT ALL FROM form_facts_delete)
  JOIN form_versions ON for_id = fcsc_for_id
), both_ages AS (
  SELECT true AS is_old, * FROM replaced
  UNION ALL BY NAME
  SELECT false AS is_old, *
  FROM form_typed_facts n
  SEMI JOIN replaced o ON for_codigo = codigo_formato AND o.fcsc_ent_id = n.fcsc_ent_id
    AND o.fcsc_fecha_balance = n.fcsc_fecha_balance
), compared AS (
  SELECT
    *,
    try_cast(fcsc_columna_valor::VARCHAR AS DECIMAL(29, 2)) AS amount,
    struct_pack(a := amount, fcsc_columna_numero, fcsc_columna_fecha, fcsc_columna_desc) AS content
  FROM both_ages
)
SELECT
  fcsc_for_id, fcsc_ent_id, fcsc_col_id, fcsc_uca_id, fcsc_rgl_id, fcsc_fecha_balance,
  count(*) FILTER (is_old) AS n_old,
  count(*) FILTER (NOT is_old) AS n_new,
  sum(amount) FILTER (is_old) AS valor_old,
  sum(amount) FILTER (NOT is_old) AS valor_new,
  CASE 0 WHEN n_old THEN 'added' WHEN n_new THEN 'removed' ELSE 'changed' END AS change
FROM compared
GROUP BY fcsc_for_id, fcsc_ent_id, fcsc_col_id, fcsc_uca_id, fcsc_rgl_id, fcsc_fecha_balance
HAVING list_sort(list(content) FILTER (is_old))
  IS DISTINCT FROM list_sort(list(content) FILTER (NOT is_old))

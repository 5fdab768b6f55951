"""Maintenance, audits and reports for the long-format fact table."""

FACT_ID_COLUMNS = (
    "fcsc_for_id",
    "fcsc_ent_id",
    "fcsc_col_id",
    "fcsc_uca_id",
    "fcsc_rgl_id",
)
FACT_DATE = "fcsc_fecha_balance"
FACT_VALUE_COLUMNS = (
    "fcsc_columna_valor",
    "fcsc_columna_numero",
    "fcsc_columna_fecha",
    "fcsc_columna_desc",
)

# Loads of different forms or cut dates never write to the same partition.
FACT_PARTITION_COLUMNS = (FACT_DATE, "fcsc_for_id")

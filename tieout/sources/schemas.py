"""Input table schemas. Timestamps are in local time, with no time zone."""

from pyspark.sql.types import StructType

# One row per line of a filed form; see ``tieout.plans.forms`` for terminology. Each form also has
# a variable number of value columns, col1 to colN.
FORM_ROW_DESCRIPTORS = """
    load_process_id string, cidt string, tipo_entidad int, codigo_entidad bigint, fecha_corte date,
    codigo_formato string, cod_unidad_captura int, cod_subcuenta int, consecutivo bigint,
    recibido_en timestamp_ntz
"""

# One row per reported cell: the IDs of its form version, entity, column, capture unit and line,
# its cutoff date, its value in the column for its data type, the batches that inserted and updated
# it, and a severity code.
FORM_FACTS = """
    fcsc_for_id bigint, fcsc_ent_id bigint, fcsc_col_id bigint, fcsc_uca_id bigint,
    fcsc_rgl_id bigint, fcsc_fecha_balance date, fcsc_columna_valor double,
    fcsc_columna_numero int, fcsc_columna_fecha date, fcsc_columna_desc string,
    sk_lote bigint, sk_lote_upd bigint, cod_severidad int
"""

# The batch ID (sk_lote) that a process assigned to a transmission, with the execution timestamp.
BATCH_REGISTER = """
    n_proceso int, proceso string, fecha_corte date, tipo_entidad int, codigo_entidad bigint,
    cidt string, sk_lote bigint, fecha_ejecucion timestamp_ntz
"""

# Lenders by type and code. ent_tipo_hom is the standardized type the code currently files under.
ENTITIES = "ent_id bigint, ent_tipo int, ent_entidad bigint, ent_nombre string, ent_tipo_hom int"

# Form layout tables. Each row is effective from its *_fecha_desde to its *_fecha_hasta.
FORM_VERSIONS = (
    "for_id bigint, for_codigo string, for_fecha_desde date, for_fecha_hasta date"
)
FORM_COLUMNS = """
    col_id bigint, col_for_id bigint, col_codigo int, col_fecha_desde date, col_fecha_hasta date
"""
CAPTURE_UNITS = """
    uca_id bigint, uca_for_id bigint, uca_codigo int, uca_fecha_desde date, uca_fecha_hasta date
"""
FORM_LINES = """
    rgl_id bigint, rgl_for_id bigint, rgl_uca_id bigint, rgl_codigo int,
    rgl_fecha_desde date, rgl_fecha_hasta date
"""
UNIT_COLUMN_TYPES = """
    relucacol_uca_id bigint, relucacol_col_id bigint, relucacol_tipdat_id bigint,
    tipdat_nombre string, relucacol_fecha_desde date, relucacol_fecha_hasta date
"""

# A rule's target query, the form list and report that parameterize it, and its measure names.
RECON_RULES = """
    id_parametro bigint, query_azure string, formatos string, informe string, alias_comparar string
"""

# The legacy systems' CSV files, one row of raw text per record; line 0 is the header.
EXTRACT_RECORDS = """
    record_id bigint, origen string, id_parametro bigint, extracto string, file_name string,
    line_no bigint, csv_text string, extraido_en timestamp_ntz
"""

# The warehouse's monthly balance (saldo) and number of operations (cantidad) per account.
REPORT_ROWS = """
    row_id bigint, tie_fecha date, informe string, formato int, entidad string, cuenta string,
    saldo double, cantidad bigint, cargado_en timestamp_ntz
"""

TABLE_SCHEMAS = {
    "form_facts": FORM_FACTS,
    "batch_register": BATCH_REGISTER,
    "entities": ENTITIES,
    "form_versions": FORM_VERSIONS,
    "form_columns": FORM_COLUMNS,
    "capture_units": CAPTURE_UNITS,
    "form_lines": FORM_LINES,
    "unit_column_types": UNIT_COLUMN_TYPES,
    "recon_rules": RECON_RULES,
    "extract_records": EXTRACT_RECORDS,
    "report_rows": REPORT_ROWS,
}


def build_form_row_schema(num_value_columns: int) -> StructType:
    """Build the form row schema with this many value columns, which hold raw input strings."""
    value_columns_ddl = "".join(
        f", col{n} string" for n in range(1, num_value_columns + 1)
    )
    return StructType.fromDDL(FORM_ROW_DESCRIPTORS + value_columns_ddl)

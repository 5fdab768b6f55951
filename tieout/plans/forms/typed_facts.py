"""Convert resolved cells to facts, storing each value in the column for its data type."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tieout.functions.values import double_text, packed_date, truncated_int
from tieout.operators.joins import pair_rows
from tieout.plans.forms import FILER_KEY, LINE_KEY, OPENED, SUBMISSION_KEY
from tieout.plans.forms.cells import cell_number
from tieout.plans.forms.layout import resolved_cells, with_entity_id
from tieout.sources.tables import Tables

# Data type names used in the form layout.
DATA_TYPES = ("VALOR", "NUMERO", "FECHA", "DESCRIPCION")
AMOUNT_TYPE, COUNT_TYPE, DATE_TYPE, TEXT_TYPE = DATA_TYPES

SUBMISSION_LINE_KEY = (*SUBMISSION_KEY, *LINE_KEY)


def opening_date() -> Column:
    """Parse the opening date from a row's first value column."""
    return packed_date(cell_number(OPENED))


def is_reported_date() -> Column:
    """Return whether a resolved cell reports a date. A value of 0 means no date."""
    return (col("tipdat_nombre") == DATE_TYPE) & (F.abs("valor") >= 1)


def fact_values(line_date: Column) -> dict[str, Column]:
    """Return a resolved cell's four value columns, with at most one populated based on its type.

    A date cell stores its line's opening date, regardless of which column the cell is in.
    """
    data_type = col("tipdat_nombre")
    value = col("valor")
    return {
        "fcsc_columna_valor": when(data_type == AMOUNT_TYPE, value),
        "fcsc_columna_numero": when(data_type == COUNT_TYPE, truncated_int(value)),
        "fcsc_columna_fecha": when(is_reported_date(), line_date),
        "fcsc_columna_desc": when(data_type == TEXT_TYPE, double_text(value)),
    }


def with_line_dates(rows: DataFrame) -> DataFrame:
    """Self-join on the line key, adding each matching row's opening date as ``line_date``.

    Rows also match themselves, and duplicate line keys fan out into multiple facts. A row with a
    null in its line key appears once, with a null date.
    """
    dates = rows.select(*SUBMISSION_LINE_KEY, opening_date().alias("line_date"))
    return pair_rows(rows, dates, SUBMISSION_LINE_KEY, "left").select(
        *rows.columns, "line_date"
    )


def with_counted_line_dates(rows: DataFrame) -> DataFrame:
    """Like ``with_line_dates``, for reports: one row per distinct date, with a ``copies`` count."""
    dates = rows.groupBy(*SUBMISSION_LINE_KEY, opening_date().alias("line_date")).agg(
        count("*").alias("copies")
    )
    copies = coalesce("copies", lit(1)).alias("copies")
    return pair_rows(rows, dates, SUBMISSION_LINE_KEY, "left").select(
        *rows.columns, "line_date", copies
    )


def build_typed_facts(
    rows: DataFrame, tables: Mapping[str, DataFrame], *passthrough_columns: str
) -> DataFrame:
    """Build facts, without batch columns, from wide rows that have ``line_date`` and ``ent_id``."""
    id_columns = ("for_id", "ent_id", "col_id", "uca_id", "rgl_id")
    return resolved_cells(rows, tables).select(
        *passthrough_columns,
        *(col(name).alias(f"fcsc_{name}") for name in id_columns),
        col("fecha_corte").alias("fcsc_fecha_balance"),
        *(value.alias(name) for name, value in fact_values(col("line_date")).items()),
    )


def form_typed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts that the incoming forms would add, without writing them."""
    tables = Tables(spark, data_dir)
    rows = with_entity_id(with_line_dates(tables["form_rows"]), tables["entities"])
    return build_typed_facts(rows, tables, *FILER_KEY, "cidt")

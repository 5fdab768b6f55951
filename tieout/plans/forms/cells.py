"""Split reported cells into numeric values and non-numeric rejects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim, when

from tieout.functions.values import double_amount, is_number, number
from tieout.operators.unpivot import unpivot_values
from tieout.plans.forms import LINE_KEY, FORM_TRANSMISSION_KEY
from tieout.sizing import spread
from tieout.sources.scratch import create_work_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables

CELL_KEY = (*FORM_TRANSMISSION_KEY, *LINE_KEY, "numero_columna")


def cell_number(column: str) -> Column:
    """Parse a wide row's cell as a double, returning null if it is not numeric."""
    return number(col(column).cast("string"))


def cell_amount(column: str) -> Column:
    """Parse a wide row's cell as an amount, via the double that the load would store."""
    return double_amount(cell_number(column))


def get_numeric_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per numeric cell, with ``numero_columna`` and ``valor``."""
    numeric_df = unpivot_values(df).filter(is_number(col("raw_text")))
    return numeric_df.withColumn("valor", col("raw_text").try_cast("double")).drop(
        "raw_text"
    )


def get_rejected_cells(df: DataFrame) -> DataFrame:
    """Return one row per non-numeric cell, with its full raw text and the rejection reason."""
    raw_text = col("raw_text")
    reason = when(trim(raw_text) == "", "blank").when(
        raw_text.rlike("[0-9]"), "malformed"
    )
    rejected_df = unpivot_values(df).filter(~is_number(raw_text))
    return rejected_df.select(
        *CELL_KEY, "raw_text", reason.otherwise("text").alias("reason")
    )


def form_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide forms to one row per numeric cell."""
    return get_numeric_cells(spread(Tables(spark, data_dir)["form_rows"])).select(
        *CELL_KEY, "valor"
    )


def form_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells that the load rejects as non-numeric to a quarantine table and read it back."""
    rejected_df = get_rejected_cells(Tables(spark, data_dir)["form_rows"])
    quarantine_dir = create_work_dir(spark, "quarantine") / "cells"
    return StoredTable.copy_of(rejected_df, quarantine_dir, "fecha_corte").read()

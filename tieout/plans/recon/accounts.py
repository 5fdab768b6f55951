"""Account-level reconciliation, the basis for the reports in this package."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tieout.functions.values import amount
from tieout.operators.reconcile import Comparison, difference, coalesce_sides, reconcile
from tieout.operators.sides import (
    LEFT,
    RIGHT,
    is_from_side,
    filter_unmatched,
    union_sides,
)
from tieout.operators.tallies import aggregate_pairs
from tieout.plans.extracts.reading import cast_detail_records
from tieout.sizing import spread
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables

ACCOUNT_COMPARISON = Comparison(
    keys=("formato", "entidad", "cuenta"),
    measures=("saldo", "cantidad"),
    row_ids=("record_id", "row_id"),
)
ACCOUNT_KEY = ACCOUNT_COMPARISON.keys
JOIN_KEY = ACCOUNT_COMPARISON.pairing_key
MEASURES = ACCOUNT_COMPARISON.measures
# Identifies a ledger: the rows that one entity reports in one form for one cut date.
LEDGER_KEY = ("fecha_corte", "formato", "entidad")


def normalize_warehouse_accounts(
    report_rows: DataFrame, *extra_columns: str
) -> DataFrame:
    """Map warehouse balances to the extract's column names and cast the measures to amounts."""
    measures = (
        amount(col(m), report_rows.schema[m].dataType).alias(m) for m in MEASURES
    )
    cut_date = col("tie_fecha").alias("fecha_corte")
    return report_rows.select(
        "row_id", *extra_columns, cut_date, *ACCOUNT_KEY, *measures
    )


def read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the source and target from ``data_dir``, each with its row id and arrival timestamp."""
    tables = Tables(spark, data_dir)
    source = cast_detail_records(spread(tables["extract_records"]), "extraido_en")
    return source, normalize_warehouse_accounts(tables["report_rows"], "cargado_en")


def reconcile_accounts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the status, measures and balance difference of each matched pair or unmatched row."""
    return reconcile(source, target, ACCOUNT_COMPARISON).select(
        "record_id",
        "row_id",
        *coalesce_sides(*JOIN_KEY),
        "saldo",
        "saldo_az",
        "cantidad",
        "cantidad_az",
        difference("saldo").alias("diferencia"),
        "estado",
    )


def aggregate_account_pairs(source: DataFrame, target: DataFrame) -> DataFrame:
    """Aggregate statuses for reports that only need row counts and balance totals.

    See ``aggregate_pairs``.
    """
    return aggregate_pairs(source, target, ACCOUNT_COMPARISON, "saldo")


def union_sides_with_id(
    source: DataFrame, target: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union the source and target, adding ``side`` and aliasing each side's row id to ``id``."""
    sides = zip((source, target), ACCOUNT_COMPARISON.row_ids)
    return union_sides(
        *(df.select(col(id_column).alias("id"), *columns) for df, id_column in sides)
    )


def split_sides_with_id(unioned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``union_sides_with_id`` back into source and target."""
    source, target = (
        unioned.filter(is_from_side(side))
        .drop("side")
        .withColumnRenamed("id", id_column)
        for side, id_column in zip((LEFT, RIGHT), ACCOUNT_COMPARISON.row_ids)
    )
    return source, target


def side_counts() -> list[Column]:
    """Return aggregate expressions that count the source and target rows of a unioned DataFrame."""
    source_count, target_count = (
        count_if(is_from_side(side)) for side in (LEFT, RIGHT)
    )
    return [source_count.alias("n_source"), target_count.alias("n_target")]


def get_unmatched_rows(
    source: DataFrame, target: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the source rows and target rows whose join key has no match on the other side."""
    unioned = union_sides_with_id(source, target, *JOIN_KEY, *MEASURES)
    return split_sides_with_id(materialize(filter_unmatched(unioned, JOIN_KEY)))


def recon_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every account row as correct, inconsistent, missing or surplus."""
    return reconcile_accounts(*read_source_and_target(spark, data_dir))

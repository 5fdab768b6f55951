"""Diagnose a failed reconciliation by finding the segments where breaks are concentrated.

A *segment* filters on one or two of cut date, form and entity. Its *excess* is its break count
minus the count expected at the overall break rate.
"""

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, grouping, lit, when

from tieout.functions.aggregates import sum_if, sums
from tieout.functions.logic import all_of
from tieout.operators.joins import lookup_join
from tieout.operators.reconcile import is_break
from tieout.plans.recon.accounts import (
    LEDGER_KEY,
    aggregate_account_pairs,
    read_source_and_target,
)
from tieout.sources.scratch import materialize
from tieout.sources.tables import create_small_df

_METRIC_COLUMNS = ("n_rows", "n_breaks", "scaled_excess")
_SEGMENT_SCHEMA = """
    step int, fecha_corte date, formato int, entidad string, n_rows bigint, n_breaks bigint,
    excess double
"""


def find_break_segments(
    source_df: DataFrame,
    target_df: DataFrame,
    max_segments: int = 10,
    contenders: int = 1000,
) -> DataFrame:
    """Greedily select segments by excess, excluding each segment's rows from later steps.

    The reconciliation runs once. The search uses a summary that keeps only the top ``contenders``
    entities separate, as long as no other entity could rank first. It then falls back to all
    entities, so the selection is always exact.
    """
    ledgers_df = materialize(
        aggregate_account_pairs(source_df, target_df)
        .groupBy(*LEDGER_KEY)
        .agg(
            F.sum("weight").alias("n_rows"),
            sum_if(is_break(), "weight").alias("n_breaks"),
        )
    )
    total_rows, total_breaks = ledgers_df.agg(*sums("n_rows", "n_breaks")).first()
    # Scaling the excess by the total row count makes it an integer, so comparisons are exact.
    n_rows, n_breaks = (
        col(name).cast("decimal(19,0)") for name in ("n_rows", "n_breaks")
    )
    ledgers_df = ledgers_df.withColumn(
        "scaled_excess", n_breaks * total_rows - n_rows * total_breaks
    )

    candidates_df, excess_bound = _keep_candidate_entities(ledgers_df, contenders)
    segments, is_uncovered = [], lit(True)
    while len(segments) < max_segments:
        best = _find_best_segment(candidates_df.filter(is_uncovered))
        if excess_bound and (best is None or best.scaled_excess <= excess_bound):
            candidates_df, excess_bound = ledgers_df, None
            continue
        if best is None:
            break
        segments.append(
            (len(segments) + 1, *best[:-1], int(best.scaled_excess) / total_rows)
        )
        segment_filters = (
            col(name).eqNullSafe(best[name])
            for name in LEDGER_KEY
            if best[name] is not None
        )
        is_uncovered &= ~all_of(segment_filters)
    return create_small_df(source_df.sparkSession, segments, _SEGMENT_SCHEMA)


def _keep_candidate_entities(
    ledgers_df: DataFrame, top_n: int
) -> tuple[DataFrame, Decimal | None]:
    """Group entities outside the top N under null, and return an upper bound on each one's excess.

    No segment of an entity can exceed the sum of the positive excesses of that entity's ledgers.
    """
    max_excess = F.sum(greatest("scaled_excess", lit(0))).alias("promise")
    entities_df = ledgers_df.groupBy("entidad").agg(max_excess)
    top_entities_df = materialize(entities_df.orderBy(desc("promise")).limit(top_n))
    summary_df = (
        lookup_join(ledgers_df, top_entities_df, ["entidad"])
        .withColumn("entidad", when(col("promise").isNotNull(), col("entidad")))
        .groupBy(*LEDGER_KEY)
        .agg(*sums(*_METRIC_COLUMNS))
    )
    excess_bound = top_entities_df.agg(
        when(count("*") == top_n, F.min("promise"))
    ).first()[0]
    return materialize(summary_df), excess_bound


def _find_best_segment(ledgers_df: DataFrame) -> Row | None:
    grouping_sets = [
        list(columns) for size in (1, 2) for columns in combinations(LEDGER_KEY, size)
    ]
    keys_not_null = all_of(
        (grouping(name) == 1) | col(name).isNotNull() for name in LEDGER_KEY
    )
    return (
        ledgers_df.groupingSets(grouping_sets, *LEDGER_KEY)
        .agg(*sums(*_METRIC_COLUMNS), keys_not_null.alias("fully_set"))
        .filter(col("fully_set") & (col("scaled_excess") > 0))
        .select(*LEDGER_KEY, *_METRIC_COLUMNS)
        .orderBy(desc("scaled_excess"), *LEDGER_KEY)
        .first()
    )


def recon_break_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top date, form and entity segments where breaks are concentrated."""
    return find_break_segments(*read_source_and_target(spark, data_dir))

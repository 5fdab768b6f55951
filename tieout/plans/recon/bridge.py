"""Attribute the source-target balance difference to root causes and detect renumbered accounts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    lit,
    max_by,
    posexplode,
    when,
)

from tieout.functions.aggregates import sums
from tieout.functions.logic import all_not_null
from tieout.functions.values import ratio
from tieout.operators.joins import lookup_join
from tieout.operators.reconcile import is_within_tolerance, difference
from tieout.operators.sides import LEFT, RIGHT, is_from_side
from tieout.plans.recon.accounts import (
    ACCOUNT_COMPARISON,
    JOIN_KEY,
    MEASURES,
    get_unmatched_rows,
    read_source_and_target,
    side_counts,
    union_sides_with_id,
    split_sides_with_id,
)
from tieout.plans.recon.breaks import classify_error
from tieout.plans.recon.rematching import (
    find_date_shifts,
    find_fuzzy_key_matches,
    find_residual_matches,
    get_explained_split_rows,
)
from tieout.sources.scratch import materialize


def build_difference_bridge(source: DataFrame, target: DataFrame) -> DataFrame:
    """Aggregate each side's row count and the balance difference by cut date and cause.

    Every row is counted exactly once, so a cut date's differences sum to its source total minus its
    target total. Keys present on both sides are labelled ``repeated_key``, ``within_tolerance``, or
    an error type from ``classify_error``. Other rows are labelled by ``classify_unmatched_rows``.
    """
    metric_cols = ("n_source", "n_target", "diferencia")
    unmatched = _aggregate_sides(
        classify_unmatched_rows(*get_unmatched_rows(source, target)),
        "fecha_corte",
        "cause",
    )
    cause = (
        when(col("n_source") + col("n_target") > 2, "repeated_key")
        .when(is_within_tolerance("saldo", "saldo_az"), "within_tolerance")
        .otherwise(classify_error(col("saldo"), col("saldo_az")))
    )
    matched = (
        _aggregate_sides(
            union_sides_with_id(source, target, *JOIN_KEY, "saldo").dropna(
                subset=JOIN_KEY
            ),
            *JOIN_KEY,
        )
        .filter((col("n_source") > 0) & (col("n_target") > 0))
        .withColumn("cause", cause)
    )
    combined = unmatched.union(matched.select(*unmatched.columns))
    combined = combined.withColumn("diferencia", difference("saldo"))
    return combined.groupBy("fecha_corte", "cause").agg(*sums(*metric_cols))


def classify_unmatched_rows(missing: DataFrame, surplus: DataFrame) -> DataFrame:
    """Union the unmatched rows and label each with the first applicable ``cause``.

    In priority order, the causes are ``respelled``, ``split`` (sub-accounts that sum to the
    balance) and ``date_shift``; then ``renumbered``, matched on balance alone among the remaining
    rows; and finally ``incomplete_key`` and ``unexplained``.
    """
    causes = ["respelled", "split", "date_shift"]
    ids_by_cause = (
        _explode_pair_ids(find_fuzzy_key_matches(missing, surplus)),
        union_sides_with_id(*get_explained_split_rows(missing, surplus)).select(
            "side", "id"
        ),
        _explode_pair_ids(find_date_shifts(missing, surplus)),
    )
    ranked = (
        ids.withColumn("rank", lit(rank)) for rank, ids in enumerate(ids_by_cause)
    )
    top_cause = lit(causes)[F.min("rank")].alias("cause")
    key_causes = reduce(DataFrame.union, ranked).groupBy("side", "id").agg(top_cause)
    rows = union_sides_with_id(missing, surplus, *JOIN_KEY, *MEASURES)
    rows = materialize(rows.join(key_causes, ["side", "id"], "left"))

    residual_matches = find_residual_matches(
        *split_sides_with_id(rows.filter(col("cause").isNull()))
    )
    balance_causes = _explode_pair_ids(residual_matches).withColumn(
        "late_cause", lit("renumbered")
    )
    fallback_cause = when(all_not_null(JOIN_KEY), "unexplained").otherwise(
        "incomplete_key"
    )
    return (
        rows.join(balance_causes, ["side", "id"], "left")
        .withColumn("cause", coalesce("cause", "late_cause", fallback_cause))
        .drop("late_cause")
    )


def build_account_crosswalk(
    missing: DataFrame, surplus: DataFrame, min_cut_dates: int = 2
) -> DataFrame:
    """Map legacy accounts to the warehouse accounts that repeatedly match their balances.

    A single match may be a coincidence. A mapping requires matches on ``min_cut_dates`` cut dates,
    and both accounts must match each other more often than they match any other account. ``share``
    is the mapping's fraction of all matches for the legacy account.
    """
    filer_key = ("formato", "entidad")
    match_counts = materialize(
        find_residual_matches(missing, surplus)
        .join(missing, "record_id")
        .join(surplus.select("row_id", col("cuenta").alias("cuenta_az")), "row_id")
        .dropna(subset=["cuenta", "cuenta_az"])
        .groupBy(*filer_key, "cuenta", "cuenta_az")
        .agg(
            count_distinct("fecha_corte").alias("n_cuts"),
            F.min("fecha_corte").alias("first_cut"),
            F.max("fecha_corte").alias("last_cut"),
        )
    )

    def get_untied_top_counts(account_col: str) -> DataFrame:
        tie_counts = match_counts.groupBy(*filer_key, account_col, "n_cuts").count()
        top_counts = tie_counts.groupBy(*filer_key, account_col).agg(
            F.max("n_cuts").alias("n_cuts"),
            max_by("count", "n_cuts").alias("n_tied"),
            F.sum(col("n_cuts") * col("count")).alias("n_matches"),
        )
        return top_counts.filter(col("n_tied") == 1)

    proposals = match_counts.filter(col("n_cuts") >= min_cut_dates)
    for account_col, how in (("cuenta", "inner"), ("cuenta_az", "semi")):
        proposals = lookup_join(
            proposals,
            get_untied_top_counts(account_col),
            [*filer_key, account_col, "n_cuts"],
            how,
        )
    return proposals.select(
        *match_counts.columns, ratio("n_cuts", "n_matches").alias("share")
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        posexplode(array(*ACCOUNT_COMPARISON.row_ids)).alias("side", "id")
    )


def _aggregate_sides(rows: DataFrame, *group_cols: str) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        *side_counts(),
        F.sum(when(is_from_side(LEFT), col("saldo"))).alias("saldo"),
        F.sum(when(is_from_side(RIGHT), col("saldo"))).alias("saldo_az"),
    )


def recon_difference_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between legacy and warehouse totals by cut date and cause."""
    return build_difference_bridge(*read_source_and_target(spark, data_dir))


def recon_account_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose legacy-to-warehouse account mappings inferred from matches across cut dates."""
    return build_account_crosswalk(
        *get_unmatched_rows(*read_source_and_target(spark, data_dir))
    )

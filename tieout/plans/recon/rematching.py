"""Fallback matching for rows that an exact-key join leaves unmatched or matches more than once.

Functions that take ``missing`` and ``surplus`` expect the two DataFrames returned by
``accounts.get_unmatched_rows``.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from tieout.functions.text import fold
from tieout.functions.values import CENT, TOTAL_TYPE, month_index
from tieout.operators.joins import lookup_join, pair_rows
from tieout.operators.matching import match_nearest, pair_by_row_number
from tieout.operators.reconcile import (
    CORRECT,
    INCONSISTENT,
    MISSING,
    SURPLUS,
    is_within_tolerance,
    difference,
    measures_within_tolerance,
    join_within_tolerance,
)
from tieout.operators.similar_text import find_similar_texts
from tieout.plans.recon.accounts import (
    ACCOUNT_KEY,
    ACCOUNT_COMPARISON,
    JOIN_KEY,
    LEDGER_KEY,
    MEASURES,
    get_unmatched_rows,
    read_source_and_target,
    union_sides_with_id,
    split_sides_with_id,
)
from tieout.sources.scratch import materialize

# Warehouse sub-accounts are named as the parent account followed by ' /' and a number.
_SUB_ACCOUNT_SUFFIX = r" /[0-9]++\z"


def reconcile_one_to_one(source: DataFrame, target: DataFrame) -> DataFrame:
    """Reconcile using each row exactly once, pairing rows with the same key in order of amount.

    Blank keys are treated as equal.
    """
    text_keys = (nullif(name, lit("")).alias(name) for name in ("entidad", "cuenta"))
    rows = union_sides_with_id(
        source, target, "fecha_corte", "formato", *text_keys, *MEASURES
    )
    paired = pair_by_row_number(
        rows, JOIN_KEY, [*MEASURES, "id"], "id", *MEASURES
    ).withColumnsRenamed(
        {"left_id": "record_id", "right_id": "row_id"}
        | {f"left_{measure}": measure for measure in MEASURES}
        | {f"right_{measure}": f"{measure}_az" for measure in MEASURES}
    )
    label = (
        when(col("row_id").isNull(), MISSING)
        .when(col("record_id").isNull(), SURPLUS)
        .when(measures_within_tolerance(ACCOUNT_COMPARISON), CORRECT)
        .otherwise(INCONSISTENT)
    )
    return paired.select(
        "record_id",
        "row_id",
        difference("saldo").alias("diferencia"),
        label.alias("estado"),
    )


def find_fuzzy_key_matches(
    missing: DataFrame, surplus: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match rows by ledger and balance where the normalized accounts are within ``max_edits`` edits."""
    blocking_key = (*LEDGER_KEY, "saldo")
    normalized = materialize(
        union_sides_with_id(missing, surplus, *JOIN_KEY, "saldo")
        .dropna()
        .withColumns({name: fold(col(name)) for name in ("entidad", "cuenta")})
    )
    source, target = split_sides_with_id(normalized)
    similar_accounts = find_similar_texts(
        source, target, blocking_key, "cuenta", max_edits
    )
    source = source.withColumnRenamed("cuenta", "left_text")
    target = target.withColumnRenamed("cuenta", "right_text")
    matched_source = materialize(
        lookup_join(
            source, similar_accounts, [*blocking_key, "left_text"], "inner"
        ).drop("left_text")
    )
    candidates = pair_rows(
        matched_source, target, [*blocking_key, "right_text"], "inner"
    )
    return candidates.select("record_id", "row_id", "distance")


def find_date_shifts(
    missing: DataFrame, surplus: DataFrame, max_months: int = 3
) -> DataFrame:
    """Match each missing row to the nearest-month surplus row with the same account and measures.

    Surplus rows are deduplicated, keeping the smallest id, so even an account with very many rows
    yields only a few candidates per missing row.
    """
    deduplicated = surplus.dropna(subset=JOIN_KEY).groupBy(*JOIN_KEY, *MEASURES)
    deduplicated = deduplicated.agg(F.min("row_id").alias("row_id"))
    month_shift = month_index("fecha_corte_az") - month_index("fecha_corte")
    sort_key = struct(
        F.abs(month_shift), -unix_date("fecha_corte_az"), "row_id", "fecha_corte_az"
    )
    return (
        join_within_tolerance(missing, deduplicated, ACCOUNT_KEY, ACCOUNT_COMPARISON)
        .filter(F.abs(month_shift).between(1, max_months))
        .groupBy("record_id", "fecha_corte")
        .agg(F.min(sort_key).alias("best"))
        .select("record_id", "best.row_id", "fecha_corte", "best.fecha_corte_az")
        .withColumn("months_shifted", month_shift)
    )


def find_split_matches(missing: DataFrame, surplus: DataFrame) -> DataFrame:
    """Find missing rows whose account is split into two or more warehouse sub-accounts."""
    # Semi-join first to avoid collecting id lists that won't appear in the result.
    sub_accounts = lookup_join(
        _get_sub_account_rows(surplus),
        missing.select(*JOIN_KEY).distinct(),
        JOIN_KEY,
        "semi",
    )
    row_ids = sort_array(collect_list("row_id"))
    parent_totals = (
        sub_accounts.groupBy(*JOIN_KEY)
        .agg(row_ids.alias("row_ids"), F.sum("saldo").alias("saldo_az"))
        .filter(size("row_ids") >= 2)
    )
    return lookup_join(missing, parent_totals, JOIN_KEY, "inner").select(
        "record_id",
        "row_ids",
        "saldo",
        "saldo_az",
        is_within_tolerance("saldo", "saldo_az").alias("explained"),
    )


def get_explained_split_rows(
    missing: DataFrame, surplus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the missing and sub-account rows of ``find_split_matches`` results whose totals agree."""
    sub_accounts = _get_sub_account_rows(surplus)
    parent_totals = sub_accounts.groupBy(*JOIN_KEY).agg(
        count("*").alias("n"), F.sum("saldo").alias("saldo_az")
    )
    matched = lookup_join(missing, parent_totals.filter("n >= 2"), JOIN_KEY, "inner")
    explained = matched.filter(is_within_tolerance("saldo", "saldo_az")).select(
        *missing.columns
    )
    return explained, lookup_join(
        sub_accounts, explained.select(*JOIN_KEY).distinct(), JOIN_KEY, "semi"
    )


def _get_sub_account_rows(surplus: DataFrame) -> DataFrame:
    """Return sub-account rows with the account replaced by its parent account."""
    sub_accounts = surplus.filter(col("cuenta").rlike(_SUB_ACCOUNT_SUFFIX))
    return sub_accounts.withColumn(
        "cuenta", regexp_replace("cuenta", _SUB_ACCOUNT_SUFFIX, "")
    )


def find_residual_matches(
    missing: DataFrame, surplus: DataFrame, max_difference: Decimal = Decimal("1.00")
) -> DataFrame:
    """Match rows one to one within each ledger, closest balances first, ignoring accounts."""
    cents = (col("saldo") * 100).cast("decimal(29,0)").alias("position")
    rows = union_sides_with_id(missing, surplus, *LEDGER_KEY, cents).dropna()
    return match_nearest(rows, LEDGER_KEY, int(max_difference * 100)).select(
        col("left_id").alias("record_id"),
        col("right_id").alias("row_id"),
        (col("offset") * lit(CENT)).cast(TOTAL_TYPE).alias("diferencia"),
    )


def recon_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile using each row exactly once, even with duplicate or blank keys."""
    return reconcile_one_to_one(*read_source_and_target(spark, data_dir))


def recon_key_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match missing and surplus rows that refer to the same account with different spellings."""
    return find_fuzzy_key_matches(
        *get_unmatched_rows(*read_source_and_target(spark, data_dir))
    )


def recon_date_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing rows that the warehouse booked under a nearby cut date."""
    return find_date_shifts(
        *get_unmatched_rows(*read_source_and_target(spark, data_dir))
    )


def recon_split_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy balances that are split across multiple warehouse sub-accounts."""
    return find_split_matches(
        *get_unmatched_rows(*read_source_and_target(spark, data_dir))
    )


def recon_residual_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched rows by nearest balance to identify renumbered accounts."""
    return find_residual_matches(
        *get_unmatched_rows(*read_source_and_target(spark, data_dir))
    )

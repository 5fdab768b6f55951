"""Skew-resistant equi-joins for data where one key holds a large share of the rows.

Join keys must have the same names on both sides; all other column names must differ.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tieout.functions.logic import all_of, all_not_null
from tieout.operators.skew import detect_hot_keys, mark_hot_keys
from tieout.sizing import input_bytes, is_small


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table with few rows per key: ``left``, ``inner``, ``semi`` or ``anti``.

    Spark broadcasts the lookup table if its runtime size allows. Otherwise it shuffles both sides
    and splits skewed partitions. It can only split a shuffle that no adjacent aggregation reuses,
    which the key hash in the join condition ensures.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    return df.join(
        lookup_df, _build_join_condition(df, lookup_df, key_aliases, nulls_match), how
    ).drop(*key_aliases.values())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in a small one, so a later join won't shuffle all of it.

    Return ``df`` unchanged when filtering wouldn't pay off: ``keys_df`` is large, or ``df`` is
    small or not much larger than ``keys_df``.
    """
    if (
        is_small(df)
        or not is_small(keys_df)
        or input_bytes(df) < 10 * input_bytes(keys_df)
    ):
        return df
    return lookup_join(
        df, keys_df.select(*keys).distinct(), keys, "semi", nulls_match=True
    )


def pair_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    suffix: str = "_right",
    row_ids: Sequence[str] = (),
    balanced: bool = False,
) -> DataFrame:
    """Join two large DataFrames many-to-many: ``full``, ``left`` or ``inner``.

    The right side's join keys are kept with ``suffix`` appended. Null keys never match. ``row_ids``
    only speeds up ``detect_hot_keys``, and ``balanced`` skips it if the caller has already run it.

    Spark can't split skewed partitions in a full outer join, so hot keys are salted: the side with
    more rows for a key is spread over several tasks, and the other side's rows are replicated to
    each. The heavier side is known to contain the key, so an unmatched replica is a salting
    artefact and is dropped. Keys containing a null are spread on both sides and never replicated.
    """
    key_aliases = {key: f"{key}{suffix}" for key in keys}
    hot_keys = None if balanced else detect_hot_keys([left, right], keys, row_ids)
    if hot_keys is None:
        return _sort_merge_join(left, right, key_aliases, how)

    left = _salt_hot_keys(left, keys, hot_keys, side=0)
    right = _salt_hot_keys(right, keys, hot_keys, side=1).withColumnRenamed(
        "_copy", "_right_copy"
    )
    is_unmatched_replica = when(col("_salt").isNull(), col("_right_copy")).otherwise(
        col("_right_salt").isNull() & col("_copy")
    )
    joined = _sort_merge_join(left, right, {**key_aliases, "_salt": "_right_salt"}, how)
    return joined.filter(~is_unmatched_replica).drop(
        "_salt", "_copy", "_right_salt", "_right_copy"
    )


def _sort_merge_join(
    left: DataFrame, right: DataFrame, key_aliases: Mapping[str, str], how: str
) -> DataFrame:
    """Force a sort-merge join.

    Spark estimates size from compressed files and might broadcast a few columns of a large table.
    """
    right = right.withColumnsRenamed(dict(key_aliases))
    return left.join(
        right.hint("merge"), _build_join_condition(left, right, key_aliases), how
    )


def _salt_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, side: int
) -> DataFrame:
    n_splits = coalesce("_splits", lit(1))
    is_replicated = coalesce(col("_heavy_side") != side, lit(False)) & all_not_null(
        keys
    )
    # Use a deterministic salt so a retried task sends every row to the same partition. The input
    # partition id distinguishes exact duplicates.
    salt = pmod(F.hash(*df.columns, spark_partition_id()), n_splits)
    salts = when(is_replicated, sequence(lit(0), n_splits - 1)).otherwise(array(salt))
    marked = mark_hot_keys(df, keys, hot_keys).withColumns(
        {"_copy": is_replicated, "_salts": salts}
    )
    return marked.select(*df.columns, "_copy", explode("_salts").alias("_salt"))


def _build_join_condition(
    left: DataFrame,
    right: DataFrame,
    key_aliases: Mapping[str, str],
    nulls_match: bool = False,
) -> Column:
    """Build the equi-join condition, with a key hash first so sorts avoid comparing long strings."""
    keys_equal = all_of(
        col(key).eqNullSafe(col(alias)) if nulls_match else col(key) == col(alias)
        for key, alias in key_aliases.items()
    )
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    same_type_keys = {
        key: alias
        for key, alias in key_aliases.items()
        if left_types[key] == right_types[alias]
    }
    if not same_type_keys:
        return keys_equal
    return (
        xxhash64(*same_type_keys) == xxhash64(*same_type_keys.values())
    ) & keys_equal

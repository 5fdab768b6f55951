"""Detect hot keys: skewed keys that produce more rows than a single task should process."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    ceil,
    col,
    count_if,
    greatest,
    least,
    lit,
    xxhash64,
)

from tieout.functions.logic import all_of
from tieout.sizing import is_small, get_rows_per_task, get_shuffle_partitions
from tieout.sources.scratch import materialize

# Expected sample size for a key right at the hot threshold: for a single input, and per side for
# a join of two equally sized sides.
_SAMPLED_ROWS, _SAMPLED_ROWS_PER_SIDE = 200, 12
# Hot key lists up to this size are kept in memory; longer ones are materialized.
_SMALL_KEY_LIST_THRESHOLD = 1000


def detect_hot_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], row_ids: Sequence[str] = ()
) -> DataFrame | None:
    """Return the hot keys of one DataFrame or of a join of several, or None if there are none.

    A key's output size is the product of its row counts per input, estimated from a sample.
    Sampling only affects how work is distributed, never the final result. Each returned row has a
    key, the number of tasks it needs (``_splits``) and the index of the input with the most rows
    for that key (``_heavy_side``).

    ``row_ids`` lists id columns that an input may have. Sampling by id is pushed down to the scan,
    so keys that are expensive to parse are only parsed for the sampled rows.
    """
    spark = dfs[0].sparkSession
    rows_per_task = get_rows_per_task(spark)
    join_fraction = (
        _SAMPLED_ROWS_PER_SIDE / math.sqrt(rows_per_task) if len(dfs) > 1 else 0
    )
    fraction = min(1.0, max(_SAMPLED_ROWS / rows_per_task, join_fraction))
    sample_dfs = (
        _sample_by_hash(df, fraction, row_ids).select(*keys, lit(i).alias("_side"))
        for i, df in enumerate(dfs)
    )
    num_splits = ceil(
        least(col("_work") / rows_per_task, lit(4 * get_shuffle_partitions(spark)))
    )
    sample_counts = (count_if(col("_side") == i) for i in range(len(dfs)))
    estimated_counts = array(
        *(greatest(n - 1, lit(0)) / fraction + 1 for n in sample_counts)
    )
    output_size = math.prod(col("_rows")[i] for i in range(len(dfs)))
    largest_side = array_position("_rows", array_max("_rows")) - 1
    hot_keys_df = (
        reduce(DataFrame.union, sample_dfs)
        .groupBy(*keys)
        .agg(estimated_counts.alias("_rows"))
        .withColumn("_work", output_size)
        .filter(col("_work") > rows_per_task)
        .select(
            *keys,
            num_splits.cast("int").alias("_splits"),
            largest_side.alias("_heavy_side"),
        )
    )
    collected_keys = hot_keys_df.limit(_SMALL_KEY_LIST_THRESHOLD + 1).toArrow()
    if len(collected_keys) > _SMALL_KEY_LIST_THRESHOLD:
        return materialize(hot_keys_df)
    return (
        spark.createDataFrame(collected_keys, hot_keys_df.schema)
        if len(collected_keys)
        else None
    )


def mark_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add ``_splits`` and ``_heavy_side`` from ``detect_hot_keys``; both are null for regular keys."""
    key_aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    lookup_df = (
        broadcast(hot_keys_df) if is_small(hot_keys_df) else hot_keys_df
    ).withColumnsRenamed(key_aliases)
    return df.join(lookup_df, join_condition, "left").drop(*key_aliases.values())


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (regular, hot) rows using the output of ``detect_hot_keys``."""
    marked_df = mark_hot_keys(df, keys, hot_keys_df)
    is_hot = col("_splits").isNotNull()
    return marked_df.filter(~is_hot).select(*df.columns), marked_df.filter(
        is_hot
    ).select(*df.columns)


def detect_and_split_hot_keys(
    df: DataFrame, keys: Sequence[str], row_ids: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into (regular, hot) rows, or return ``(df, None)`` if no key is hot."""
    hot_keys_df = detect_hot_keys([df], keys, row_ids)
    return (
        (df, None) if hot_keys_df is None else split_by_hot_keys(df, keys, hot_keys_df)
    )


def split_sides_by_hot_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], row_ids: Sequence[str] = ()
) -> tuple[Sequence[DataFrame], Sequence[DataFrame] | None]:
    """Split join inputs into (regular, hot) rows, or return ``(dfs, None)`` if no join key is hot."""
    hot_keys_df = detect_hot_keys(dfs, keys, row_ids)
    if hot_keys_df is None:
        return dfs, None
    regular_dfs, hot_dfs = zip(
        *(split_by_hot_keys(df, keys, hot_keys_df) for df in dfs)
    )
    return regular_dfs, hot_dfs


def _sample_by_hash(
    df: DataFrame, fraction: float, row_ids: Sequence[str]
) -> DataFrame:
    id_cols = [name for name in row_ids if name in df.columns]
    if not id_cols:
        return df.sample(fraction, seed=1)
    return df.filter(F.abs(xxhash64(*id_cols) / 2.0**63) <= fraction)

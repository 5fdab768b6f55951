"""Skew-aware window operators: running totals, row numbers, consecutive runs, medians and top N.

A window function sorts each group in a single task. These operators use a window for regular keys
and range-partition hot keys, with identical results.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tieout.functions.values import zero_if_null
from tieout.operators.joins import lookup_join
from tieout.operators.skew import detect_and_split_hot_keys
from tieout.sizing import get_shuffle_partitions
from tieout.sources.scratch import materialize

Order = Sequence[Column | str]


def window_by_keys(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``, with a leading hash to make sort comparisons cheaper."""
    return Window.partitionBy(xxhash64(*keys), *keys)


def add_running_totals(
    rows: DataFrame, keys: Sequence[str], order: Order, **weights: Column
) -> DataFrame:
    """Add a running total of each weight per group, including the current row.

    ``order`` must have no ties and the weights must be non-null.
    """
    regular_df, hot_df = detect_and_split_hot_keys(rows, keys, row_ids=["id"])
    totals_df = _with_cumulative_sums(regular_df, keys, order, weights)
    if hot_df is None:
        return totals_df
    return totals_df.unionByName(
        _with_running_totals_by_range(hot_df, keys, order, weights)
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must have no ties."""
    return add_running_totals(rows, keys, order, **{name: lit(1)})


def assign_unique_ids(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Assign unique positive ids to distinct rows, with few gaps and no global sort.

    Rows are hashed into buckets and ids are interleaved across the buckets. Unlike
    ``monotonically_increasing_id``, this is deterministic across task retries.
    """
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return rows.withColumn(name, (row_number - 1) * num_buckets + bucket + 1)


def add_consecutive_run_id(
    rows: DataFrame, keys: Sequence[str], position_col: str, name: str
) -> DataFrame:
    """Add an id for each run of consecutive integer positions in a group (gaps and islands).

    Positions must be unique within a group.
    """
    numbered_df = add_row_numbers(rows, keys, [position_col], name)
    return numbered_df.withColumn(name, col(position_col) - col(name))


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based row number.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows for
    a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= n)


def with_median_and_mad(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add each group's row count (``n_values``), ``median`` and ``spread``.

    ``value`` must be a non-null amount column. ``spread`` is the median absolute deviation (MAD).
    Both statistics are exact decimals.
    """

    def add_stats(df: DataFrame, median_fn: Callable) -> DataFrame:
        median_df = median_fn(df, keys, value, "median")
        deviation_df = median_df.withColumn(
            "_distance", F.abs(col(value) - col("median"))
        )
        return median_fn(
            deviation_df.drop("n_values"), keys, "_distance", "spread"
        ).drop("_distance")

    regular_df, hot_df = detect_and_split_hot_keys(rows, keys)
    result_df = add_stats(regular_df, _with_median_by_window)
    if hot_df is None:
        return result_df
    return result_df.unionByName(add_stats(materialize(hot_df), _with_median_by_range))


def _with_median_by_window(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    window = window_by_keys(keys)
    ranked_df = rows.withColumns(
        {
            "_upto": F.row_number().over(window.orderBy(value)),
            "n_values": count("*").over(window),
        }
    )
    middle_sum = F.sum(_median_contribution(value, lit(1))).over(window)
    return ranked_df.withColumn(name, _halve(middle_sum)).drop("_upto")


def _with_median_by_range(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    value_counts_df = materialize(
        rows.groupBy(*keys, value).agg(count("*").alias("_copies"))
    )
    sizes_df = value_counts_df.groupBy(*keys).agg(F.sum("_copies").alias("n_values"))
    ranked_df = _with_running_totals_by_range(
        value_counts_df, keys, [value], {"_upto": col("_copies")}
    )
    medians_df = (
        lookup_join(ranked_df, materialize(sizes_df), keys, nulls_match=True)
        .groupBy(*keys, "n_values")
        .agg(_halve(F.sum(_median_contribution(value, col("_copies")))).alias(name))
    )
    return lookup_join(rows, materialize(medians_df), keys, nulls_match=True)


def _halve(value: Column) -> Column:
    """Divide by two, using a scale of 4 so that an amount halved twice stays exact."""
    return (value.cast("decimal(34,4)") * lit(Decimal("0.5"))).cast("decimal(32,4)")


def _median_contribution(value: str, frequency: Column) -> Column:
    """Return the value times the number of middle ranks it covers, or null if it covers neither.

    The value occupies ``frequency`` consecutive ranks ending at ``_upto``.
    """
    size = col("n_values")
    last_rank = col("_upto")
    has_lower, has_upper = (
        floor((size + offset) / 2).between(last_rank - frequency + 1, last_rank)
        for offset in (1, 2)
    )
    return when(has_lower & has_upper, col(value) + col(value)).when(
        has_lower | has_upper, col(value)
    )


def _with_cumulative_sums(
    rows: DataFrame, keys: Sequence[str], order: Order, weights: Mapping[str, Column]
) -> DataFrame:
    window = (
        window_by_keys(keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(weight).over(window) for name, weight in weights.items()}
    )


def _with_running_totals_by_range(
    rows: DataFrame, keys: Sequence[str], order: Order, weights: Mapping[str, Column]
) -> DataFrame:
    """Compute running totals per range partition, offset by the group's total in earlier partitions."""
    # Range bounds are sampled, so materialize to ensure both uses see the same partitioning.
    repartitioned_df = rows.repartitionByRange(
        2 * get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    tagged_df = materialize(repartitioned_df.withColumn("_slice", spark_partition_id()))
    partition_keys = [*keys, "_slice"]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_struct = struct(
        *(
            zero_if_null(F.sum(name).over(preceding_window)).alias(name)
            for name in weights
        )
    )
    offsets_df = (
        tagged_df.groupBy(*partition_keys)
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(*partition_keys, offset_struct.alias("_earlier"))
    )
    local_totals_df = _with_cumulative_sums(tagged_df, partition_keys, order, weights)
    return (
        lookup_join(
            local_totals_df, materialize(offsets_df), partition_keys, nulls_match=True
        )
        .withColumns({name: col(name) + col("_earlier")[name] for name in weights})
        .drop("_slice", "_earlier")
    )

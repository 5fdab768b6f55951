"""Choose partitioning and parallelism based on input size.

Two session settings control this. Neither affects results.

``spark.tieout.rowsPerTask``
    Maximum rows per key in a single task; a key with more is a hot key and is split across tasks.
``spark.tieout.smallInputBytes``
    Maximum size of a small input, which may be broadcast and is repartitioned across the cores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, greatest, least, lit

ROWS_PER_TASK = "spark.tieout.rowsPerTask"
SMALL_INPUT_BYTES = "spark.tieout.smallInputBytes"

_MIB = 2**20
# Below this size, parsing in a single task is faster than shuffling to several.
_MIN_REPARTITION_BYTES = _MIB
_MIN_ROWS_PER_TASK = 20_000
# Sorting this many rows of a dozen numeric columns takes about 300 MiB per task.
_MAX_ROWS_PER_SORT_TASK = 2_500_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key for a single task."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: Column) -> Column:
    """Estimate the task count for ``n_rows``: a baseline for parallelism, more for large inputs."""
    baseline = least(
        n_rows / _MIN_ROWS_PER_TASK, lit(_get_small_input_task_count(spark) - 1)
    )
    return floor(greatest(n_rows / get_rows_per_task(spark), baseline)) + 1


def estimate_sort_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count needed to sort narrow rows without spilling."""
    baseline = min(n_rows // _MIN_ROWS_PER_TASK, _get_small_input_task_count(spark) - 1)
    return max(n_rows // _MAX_ROWS_PER_SORT_TASK, baseline) + 1


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's inputs, based on Spark's file listing statistics."""
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(n).stats().sizeInBytes())) for n in range(scans.size())
    )


def is_small(*dfs: DataFrame) -> bool:
    """Return whether the DataFrames' combined input size is at most ``SMALL_INPUT_BYTES``."""
    return sum(map(input_bytes, dfs)) <= _get_small_input_bytes(dfs[0].sparkSession)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark scans in one task, so it can be parsed in parallel.

    Large inputs already have enough splits and are returned without a shuffle.
    """
    spark = rows.sparkSession
    size_bytes = 0 if rows.isStreaming else input_bytes(rows)
    if not _MIN_REPARTITION_BYTES < size_bytes <= _get_small_input_bytes(spark):
        return rows
    return rows.repartition(_get_small_input_task_count(spark))


def cluster_by(rows: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Cluster rows by the given columns to minimize the number of files written per partition.

    Rebalancing splits a skewed partition across tasks, but would coalesce a small input into one
    task that writes every file sequentially. Small inputs are hash-partitioned instead.
    """
    if columns and is_small(rows):
        return rows.repartition(
            _get_small_input_task_count(rows.sparkSession), *columns
        )
    return rows.hint("rebalance", *columns)


def _get_small_input_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(16 * _MIB)))


def _get_small_input_task_count(spark: SparkSession) -> int:
    return min(spark.sparkContext.defaultParallelism, 16)

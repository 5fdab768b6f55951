"""One-to-one matching of two datasets, by row number or by nearest value."""

from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
)

from tieout.operators.joins import lookup_join
from tieout.operators.ranking import Order, add_consecutive_run_id, add_row_numbers
from tieout.operators.sides import LEFT, RIGHT, is_from_side
from tieout.sizing import get_rows_per_task
from tieout.sources.scratch import materialize


def pair_by_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, *value_cols: str
) -> DataFrame:
    """Pair the n-th left row with the n-th right row of each key, treating null keys as equal.

    Each of ``value_cols`` is returned as ``left_<name>`` and ``right_<name>``, with nulls where
    one side has no n-th row.
    """
    numbered_df = add_row_numbers(df, [*keys, "side"], order, "place")
    agg_exprs = [
        F.max(when(is_from_side(side), col(name))).alias(f"{prefix}_{name}")
        for side, prefix in ((LEFT, "left"), (RIGHT, "right"))
        for name in value_cols
    ]
    return numbered_df.groupBy(*keys, "place").agg(*agg_exprs)


def match_nearest(df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Greedily match left and right rows per key whose ``position`` differs by at most ``max_gap``.

    The input has the keys, ``side``, a bigint ``id`` and an integral ``position``, all non-null.
    Returns ``left_id``, ``right_id`` and ``offset`` (left minus right). The result is equivalent to
    picking candidate pairs by distance, then left id, then right id, without enumerating them.

    A cluster that fits in one task is matched in memory. Larger clusters are split at gaps that no
    pair can span. If a cluster is still too large, its nearest pairs are matched and removed in
    distributed iterations until it is sparse enough to split.
    """
    cluster_keys = [*keys, "cluster"]
    match_dfs = []

    def match_small_clusters(clustered_df: DataFrame) -> DataFrame:
        count_exprs = [
            count("*").alias("size"),
            count_if(is_from_side(LEFT)).alias("lefts"),
        ]
        sizes_df = clustered_df.groupBy(*cluster_keys).agg(*count_exprs)
        two_sided_df = sizes_df.filter(col("lefts").between(1, col("size") - 1))
        sized_df = materialize(
            lookup_join(clustered_df, two_sided_df, cluster_keys, "inner")
        )
        fits_in_task = col("size") <= get_rows_per_task(df.sparkSession)
        match_dfs.append(
            _match_clusters(
                sized_df.filter(fits_in_task), cluster_keys, range(max_gap + 1)
            )
        )
        return sized_df.filter(~fits_in_task).select(*keys, "side", "id", "position")

    oversized_df = match_small_clusters(df.withColumn("cluster", lit(0)))
    while not oversized_df.isEmpty():
        oversized_df = match_small_clusters(
            _split_into_clusters(oversized_df, keys, max_gap)
        )
        gap = _find_min_gap(oversized_df, keys, max_gap)
        if gap is None:
            break
        pairs_df = materialize(_match_at_gap(gap, oversized_df, keys))
        match_dfs.append(pairs_df)
        matched_ids_df = pairs_df.select(
            posexplode(array("left_id", "right_id")).alias("side", "id")
        )
        oversized_df = materialize(
            oversized_df.join(matched_ids_df, ["side", "id"], "anti")
        )
    return reduce(DataFrame.union, match_dfs)


def _position_bucket(width: int) -> Column:
    """Return the bucket index ``floor(position / width)``."""
    position = col("position")
    return floor((position - pmod(position, width)).cast("decimal(32,0)") / width)


def _split_into_clusters(df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Assign a cluster id to each run of consecutive non-empty buckets of width ``max_gap``.

    No pair can span an empty bucket, so the clusters can be matched independently.
    """
    bucketed_df = df.withColumn("cell", _position_bucket(max(max_gap, 1)))
    runs_df = add_consecutive_run_id(
        bucketed_df.select(*keys, "cell").distinct(), keys, "cell", "cluster"
    )
    return lookup_join(bucketed_df, materialize(runs_df), [*keys, "cell"], "inner")


def _find_min_gap(df: DataFrame, keys: Sequence[str], max_gap: int) -> int | None:
    """Return the smallest left-right distance within any key, or None if none is within ``max_gap``."""
    bucket = _position_bucket(max(max_gap, 1))
    positions_df = df.select(*keys, "side", "position").distinct()
    bucketed_df = positions_df.withColumn("cell", explode(array(bucket, bucket + 1)))
    window = Window.partitionBy(*keys, "cell").orderBy("position", "side")
    distance = col("position") - lag("position").over(window)
    changes_side = lag("side").over(window) != col("side")
    gaps_df = bucketed_df.select(when(changes_side, distance).alias("gap"))
    return (
        gaps_df.filter(col("gap") <= max_gap).agg(F.min("gap").cast("int")).first()[0]
    )


def _match_at_gap(gap: int, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Match rows that are exactly ``gap`` apart, assuming no closer pair exists.

    Positions ``gap`` apart on alternating sides form chains. In a chain of up to three positions,
    any left row can match any right row, so rows are paired in id order. For a longer chain, only
    the first rows that fit in a task are matched, in memory; the rest go to the next iteration.
    """
    residue = (
        pmod(col("position") + col("side") * gap, 2 * gap) if gap else col("position")
    )
    step = _position_bucket(gap) if gap else col("side")
    position_keys = [*keys, "side", "position"]
    chain_keys = [*keys, "lane", "chain"]
    positions_df = (
        df.select(*position_keys)
        .distinct()
        .withColumns({"lane": residue, "step": step})
    )
    positions_df = materialize(
        add_consecutive_run_id(positions_df, [*keys, "lane"], "step", "chain")
    )
    lengths_df = (
        positions_df.groupBy(*chain_keys)
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    chains_df = materialize(
        lookup_join(
            df,
            lookup_join(positions_df, lengths_df, chain_keys, "inner"),
            position_keys,
            "inner",
        )
    )

    offset = (col("left_position") - col("right_position")).cast("bigint")
    pairs_df = pair_by_row_number(
        chains_df.filter(col("length") <= 3), chain_keys, ["id"], "id", "position"
    )
    pairs_df = pairs_df.select("left_id", "right_id", offset.alias("offset")).dropna()
    long_chains_df = chains_df.filter(col("length") > 3)
    if long_chains_df.isEmpty():
        return pairs_df
    return pairs_df.union(
        _match_clusters(
            _get_chain_heads(long_chains_df, chain_keys, gap), chain_keys, [gap]
        )
    )


def _get_chain_heads(df: DataFrame, chain_keys: Sequence[str], gap: int) -> DataFrame:
    """Return each chain's first left rows and, per position, as many right rows as they could match."""
    left_df = add_row_numbers(
        df.filter(is_from_side(LEFT)), chain_keys, ["id"], "place"
    )
    left_df = left_df.filter(col("place") <= get_rows_per_task(df.sparkSession))
    neighbours = explode(array(col("position") - gap, col("position") + gap))
    position_keys = [*chain_keys, "position"]
    left_counts_df = (
        left_df.select(*chain_keys, neighbours.alias("position"))
        .groupBy(*position_keys)
        .count()
    )
    candidates_df = lookup_join(
        df.filter(is_from_side(RIGHT)), left_counts_df, position_keys, "inner"
    )
    right_df = add_row_numbers(candidates_df, position_keys, ["id"], "place")
    return left_df.unionByName(
        right_df.filter(col("place") <= col("count")).drop("count")
    )


def _match_clusters(
    df: DataFrame, cluster_keys: Sequence[str], gaps: Sequence[int]
) -> DataFrame:
    """Match rows within each cluster, streaming so that a task holds one cluster in memory at a time."""
    is_first = (
        row_number().over(Window.partitionBy(*cluster_keys).orderBy("side", "id")) == 1
    )
    sorted_df = df.select(is_first.alias("first"), "side", "id", "position")
    return sorted_df.mapInArrow(
        _make_cluster_matcher(gaps), "left_id bigint, right_id bigint, offset bigint"
    )


def _make_cluster_matcher(gaps: Sequence[int]) -> Callable:
    """Build the ``mapInArrow`` function from closures, so executors don't need this package installed."""

    def match_cluster(rows: Iterator[tuple]) -> Iterator[dict]:
        left_rows, right_queues = [], defaultdict(deque)
        for _, side, row_id, position in rows:
            if side == LEFT:
                left_rows.append((row_id, int(position)))
            else:
                right_queues[int(position)].append(row_id)
        right_positions = sorted(right_queues)
        max_gap = max(gaps)
        left_rows = [
            (left_id, position)
            for left_id, position in left_rows
            if bisect_left(right_positions, position - max_gap)
            < bisect_right(right_positions, position + max_gap)
        ]
        for gap in gaps:
            unmatched = []
            for left_id, position in left_rows:
                neighbours = (position - gap, position + gap)
                candidates = [
                    (right_queues[pos][0], pos)
                    for pos in neighbours
                    if right_queues.get(pos)
                ]
                if candidates:
                    right_id, right_position = min(candidates)
                    right_queues[right_position].popleft()
                    yield {
                        "left_id": left_id,
                        "right_id": right_id,
                        "offset": position - right_position,
                    }
                else:
                    unmatched.append((left_id, position))
            left_rows = unmatched
            if not left_rows:
                return

    def assign_cluster_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        cluster_id = 0
        for batch in batches:
            for is_first, *row in zip(*batch.to_pydict().values()):
                cluster_id += is_first
                yield cluster_id, *row

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters = groupby(assign_cluster_ids(batches), itemgetter(0))
        pairs = (pair for _, rows in clusters for pair in match_cluster(rows))
        while chunk := list(islice(pairs, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    return match_partition

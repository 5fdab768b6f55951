"""Find four offsetting amounts within each group, as two-to-two or three-to-one matches.

Both are meet-in-the-middle searches: a + b = c + d, and a + b = t - c. Each task handles one range
of a group's pair sums and enumerates its pairs in chunks from the group's distinct amounts. Runtime
is quadratic in the number of distinct amounts, but pairs never become rows and are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tieout.operators.sides import LEFT, RIGHT, is_from_side
from tieout.shipping import ship_package
from tieout.sizing import get_shuffle_partitions

PAIRS_PER_CHUNK = 2**19
_CHUNKS_PER_TASK = 16
_CENTS_TYPE = "decimal(31,0)"
_MATCH_SCHEMA = (
    "side long, cents string, precedence long, total string, amounts array<string>"
)


def find_four_sums(
    df: DataFrame, keys: Sequence[str], portion_pairs: int = PAIRS_PER_CHUNK
) -> DataFrame:
    """Return the sorted ``amounts`` of the top-ranked set per key, ``side`` and integer ``cents``.

    A set is two amounts whose total matches two rows on the other side, or three whose total
    matches one. Its first two amounts are the most balanced pair with their sum, and it uses an
    amount at most as often as it occurs in the input. The sets containing an amount are ranked by
    the hash of their total, because ranking by size would create long dependency chains.
    """
    spark, cents = df.sparkSession, col("cents")
    ship_package(spark)
    amounts = df.groupBy(*keys, "side", cents.cast(_CENTS_TYPE).alias("cents")).count()
    sides = (
        collect_list(when(is_from_side(side), struct(cents, "count")))
        for side in (LEFT, RIGHT)
    )
    left, right = map(sort_array, sides)
    n_tasks = ceil(count("*") ** 2 / (portion_pairs * _CHUNKS_PER_TASK))
    n_ranges = least(n_tasks, lit(get_shuffle_partitions(spark))).alias("n_ranges")
    ranges = (
        amounts.groupBy(*keys)
        .agg(
            left.alias("lefts"),
            right.alias("rights"),
            n_ranges,
            F.sum("count").alias("n_rows"),
        )
        .filter("n_rows >= 4 AND size(lefts) > 0 AND size(rights) > 0")
        .withColumn("range_no", explode(sequence(lit(0), col("n_ranges") - 1)))
        .repartition(get_shuffle_partitions(spark), *keys, "range_no")
        .select(struct(*keys).alias("key"), "lefts", "rights", "range_no", "n_ranges")
    )
    schema = StructType([ranges.schema["key"], *StructType.fromDDL(_MATCH_SCHEMA)])
    members = col("amounts").cast(f"array<{_CENTS_TYPE}>").alias("amounts")
    best_set = F.min(struct("precedence", col("total").cast("decimal(32,0)"), members))
    return (
        ranges.mapInArrow(partial(_search_batches, portion_pairs), schema)
        .select(
            "key.*", "side", cents.cast(_CENTS_TYPE), "precedence", "total", "amounts"
        )
        .groupBy(*keys, "side", "cents")
        .agg(best_set["amounts"].alias("amounts"))
    )


class _Side(NamedTuple):
    """Sorted distinct amounts and the row count of each."""

    cents: np.ndarray
    counts: np.ndarray


class _Pairs(NamedTuple):
    """Implicit pairs of each ``firsts[i]`` with every value in the sorted ``seconds[starts[i]:]``."""

    firsts: np.ndarray
    seconds: np.ndarray
    starts: np.ndarray | int

    def ends(self, bound: int) -> np.ndarray:
        """For each of ``firsts``, return the end index of its pairs with a sum below ``bound``."""
        return np.maximum(self.seconds.searchsorted(bound - self.firsts), self.starts)

    def within(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sums in ``[low, high)`` and their operand indices, ordered by first index."""
        starts = self.ends(low)
        sizes = self.ends(high) - starts
        first_idx = np.arange(len(sizes)).repeat(sizes)
        second_idx = np.arange(len(first_idx)) + (
            starts - sizes.cumsum() + sizes
        ).repeat(sizes)
        return self.firsts[first_idx] + self.seconds[second_idx], first_idx, second_idx


def _search_batches(
    portion_pairs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    names = ["key", "side", "cents", "precedence", "total", "amounts"]
    for batch in batches:
        matches = []
        for row_idx, (*side_lists, range_no, n_ranges) in enumerate(
            zip(*batch.columns[1:])
        ):
            columns = [side.values.flatten() for side in side_lists]
            cents = [list(map(int, amounts.to_pylist())) for amounts, _ in columns]
            dtype = np.int64 if max(map(abs, cents[0] + cents[1])) < 2**60 else object
            sides = [
                _Side(np.array(c, dtype), n.to_numpy())
                for c, (_, n) in zip(cents, columns)
            ]
            best_sets = _find_first_sets(
                sides, range_no.as_py(), n_ranges.as_py(), portion_pairs
            )
            for (side, amount), (precedence, total, *amounts) in best_sets.items():
                members = list(map(str, amounts))
                matches.append(
                    (row_idx, side, str(amount), precedence, str(total), members)
                )
            if len(matches) >= 10_000 or matches and row_idx == len(batch) - 1:
                row_indices, *columns = map(list, zip(*matches))
                yield pa.record_batch([batch[0].take(row_indices), *columns], names)
                matches = []


def _find_first_sets(
    sides: list[_Side], range_no: int, n_ranges: int, portion_pairs: int
) -> dict:
    """Map each (side, amount) to the precedence, total and amounts of its best set in the range."""
    sum_pairs = [
        _Pairs(cents, cents, np.arange(len(cents)) + (counts < 2))
        for cents, counts in sides
    ]
    diff_pairs = [
        _Pairs(-side.cents, other.cents, 0) for side, other in zip(sides, sides[::-1])
    ]
    min_precedence = [
        np.full(len(side.cents), np.iinfo(np.int64).max) for side in sides
    ]
    best_sets = {}

    def update_best_sets(
        side_idx: int, totals: np.ndarray, *members: np.ndarray
    ) -> None:
        """Update ``best_sets``, looping only over the few sets that rank first for some amount."""
        if not len(totals):
            return
        precedence = _precedence(totals)
        cents = sides[side_idx].cents
        for indices in members:
            np.minimum.at(min_precedence[side_idx], indices, precedence)
        for position, indices in enumerate(members):
            best_idx = np.flatnonzero(precedence == min_precedence[side_idx][indices])
            columns = (
                precedence[best_idx],
                totals[best_idx],
                *(cents[member[best_idx]] for member in members),
            )
            for candidate in zip(*(column.tolist() for column in columns)):
                key = (LEFT, RIGHT)[side_idx], candidate[2 + position]
                best_sets[key] = min(candidate, best_sets.get(key, candidate))

    for low, high in _iter_chunk_bounds(
        sum_pairs + diff_pairs, range_no, n_ranges, portion_pairs
    ):
        balanced_pairs = [
            _most_balanced_pairs(*pairs.within(low, high)) for pairs in sum_pairs
        ]
        for side_idx, (sums, smaller, larger) in enumerate(balanced_pairs):
            if not len(sums):
                continue
            _, sum_idx = _find_match_indices(balanced_pairs[1 - side_idx][0], sums)
            update_best_sets(side_idx, sums[sum_idx], smaller[sum_idx], larger[sum_idx])

            # Checking the most balanced pair is enough: if any pair with this sum has no operand
            # above the third amount, neither does that one.
            diffs, third_idx, total_idx = diff_pairs[side_idx].within(low, high)
            diff_idx, sum_idx = _find_match_indices(diffs, sums)
            members = np.stack([smaller[sum_idx], larger[sum_idx], third_idx[diff_idx]])
            has_enough_rows = (members == members[2]).sum(0) <= sides[side_idx].counts[
                members[2]
            ]
            is_valid = has_enough_rows & (members[1] <= members[2])
            update_best_sets(
                side_idx,
                sides[1 - side_idx].cents[total_idx[diff_idx[is_valid]]],
                *members[:, is_valid],
            )
    return best_sets


def _iter_chunk_bounds(
    pair_sets: list[_Pairs], range_no: int, n_ranges: int, portion_pairs: int
) -> Iterator[tuple[int, int]]:
    """Split the sums into ranges with similar pair counts and return one range's chunk bounds."""

    def count_below(bound: int) -> int:
        return sum(int((pairs.ends(bound) - pairs.starts).sum()) for pairs in pair_sets)

    def find_bound(n_pairs: int) -> int:
        low, high = -limit, limit
        while low < high:
            middle = (low + high) // 2
            low, high = (
                (middle + 1, high) if count_below(middle) < n_pairs else (low, middle)
            )
        return low

    limit = (
        2 * max(abs(int(pairs.firsts[end])) for pairs in pair_sets for end in (0, -1))
        + 1
    )
    n_total = count_below(limit)
    start, stop = (n_total * n // n_ranges for n in (range_no, range_no + 1))
    offsets = [*range(start, stop, portion_pairs), stop]
    return pairwise(
        -limit if n == 0 else limit if n == n_total else find_bound(n) for n in offsets
    )


def _most_balanced_pairs(
    sums: np.ndarray, smaller: np.ndarray, larger: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct sums and the last (most balanced) pair for each."""
    distinct, indices = np.unique(sums[::-1], return_index=True)
    return distinct, smaller[::-1][indices], larger[::-1][indices]


def _find_match_indices(
    targets: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching values in ``targets`` and in the sorted ``sums``."""
    nearest = np.minimum(sums.searchsorted(targets), len(sums) - 1)
    hits = np.flatnonzero(sums[nearest] == targets)
    return hits, nearest[hits]


def _precedence(totals: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of each total as a high-precision decimal."""
    distinct, inverse = np.unique(totals, return_inverse=True)
    encoded = (
        n.to_bytes(max(n, ~n).bit_length() // 8 + 1, signed=True)
        for n in distinct.tolist()
    )
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(value, 42) for value in encoded), np.uint64
    )
    return hashes.view(np.int64)[inverse]

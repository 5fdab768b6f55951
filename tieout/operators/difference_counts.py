"""Count a hot key's pairs that differ by at most given thresholds, without enumerating the pairs.

Each side's distinct amounts are packed into sorted tiles small enough for one task. For each pair
of tiles, binary search counts the pairs within a threshold in about the time needed to read them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tieout.functions.values import zero_if_null
from tieout.operators.joins import lookup_join
from tieout.sizing import get_rows_per_task, get_shuffle_partitions
from tieout.sources.scratch import materialize


@dataclass(frozen=True)
class DifferenceCounts:
    """Pair counter over ``tile_pairs``, which has one row per key, source tile and target tile.

    ``widest`` is the maximum difference in cents between any two amounts in the tiles.
    """

    tile_pairs: DataFrame
    widest: int

    @classmethod
    def of(
        cls, source: DataFrame, target: DataFrame, keys: Sequence[str], measure: str
    ) -> DifferenceCounts:
        """Build the tile pairs for rows with matching keys, treating a null measure as 0."""
        source_tiles, target_tiles = (
            _build_tiles(side, keys, measure) for side in (source, target)
        )
        target_tiles = target_tiles.toDF(
            *keys, "other_tile", "other_cents", "other_copies"
        )
        target_tile_ids = target_tiles.select(*keys, "other_tile")
        id_pairs = lookup_join(
            source_tiles.select(*keys, "tile"), target_tile_ids, keys, "inner"
        )
        joined = id_pairs.join(source_tiles, [*keys, "tile"]).join(
            target_tiles, [*keys, "other_tile"]
        )
        tile_pairs = joined.repartition(
            get_shuffle_partitions(source.sparkSession), *id_pairs.columns
        )
        amounts = source_tiles.select("cents").union(target_tiles.select("other_cents"))
        max_diff = amounts.agg(
            F.max(array_max("cents")) - F.min(array_min("cents"))
        ).first()[0]
        return cls(tile_pairs, int(max_diff or 0))

    def within(
        self, group_col: str, thresholds: dict[object, Sequence[int]]
    ) -> dict[object, list[int]]:
        """Count the pairs within each threshold (in cents) per value of key column ``group_col``."""

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (
                    group,
                    source_cents,
                    source_counts,
                    target_cents,
                    target_counts,
                ) in enumerate(zip(*batch)):
                    source_cents, target_cents = (
                        np.array(list(map(int, cents.as_py())), dtype)
                        for cents in (source_cents, target_cents)
                    )
                    prefix_sums = np.append(
                        0, np.cumsum(target_counts.values.to_numpy())
                    )
                    counts = [
                        source_counts.values.to_numpy()
                        @ (
                            prefix_sums[
                                np.searchsorted(
                                    target_cents, source_cents + threshold, "right"
                                )
                            ]
                            - prefix_sums[
                                np.searchsorted(
                                    target_cents, source_cents - threshold, "left"
                                )
                            ]
                        )
                        for threshold in thresholds[group.as_py()]
                    ]
                    groups = batch[0].take([i] * len(counts))
                    columns = {"name": groups, "n": range(len(counts)), "pairs": counts}
                    yield pa.record_batch(columns)

        # Amounts can overflow 64 bits, so subtract a common offset and pass them as strings.
        dtype = np.int64 if self.widest < 2**61 else object
        offset = col("cents")[0]
        source_cents, target_cents = (
            transform(name, lambda cents: (cents - offset).cast("string"))
            for name in ("cents", "other_cents")
        )
        filtered = self.tile_pairs.filter(col(group_col).isin(*thresholds))
        partial_counts = filtered.select(
            group_col, source_cents, "copies", target_cents, "other_copies"
        ).mapInArrow(
            count_pairs,
            f"name {dict(filtered.dtypes)[group_col]}, n bigint, pairs bigint",
        )
        totals = {
            group: [0] * len(group_thresholds)
            for group, group_thresholds in thresholds.items()
        }
        for group, i, n_pairs in (
            partial_counts.groupBy("name", "n").agg(F.sum("pairs")).collect()
        ):
            totals[group][i] = n_pairs
        return totals


def _build_tiles(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return the sorted distinct ``cents`` and their row counts (``copies``) per key and tile."""
    df = df.dropna(subset=keys)
    cents = (zero_if_null(measure) * 100).cast("decimal(31,0)").alias("cents")
    amounts = materialize(df.groupBy(*keys, cents).agg(count("*").alias("copies")))
    n_tiles = ceil(count("*") / get_rows_per_task(df.sparkSession)).alias("n_tiles")
    tile = pmod(xxhash64("cents"), col("n_tiles")).alias("tile")
    tiles = (
        lookup_join(amounts, amounts.groupBy(*keys).agg(n_tiles), keys)
        .groupBy(*keys, tile)
        .agg(sort_array(collect_list(struct("cents", "copies"))).alias("amounts"))
    )
    return materialize(tiles.select(*keys, "tile", "amounts.cents", "amounts.copies"))

"""Distributed two-sum: find two amounts that add up to a third, within groups of any size.

If a + b = t, then (a + b) mod n = t mod n for any n. Each group's amounts are therefore bucketed
into tiles by remainder, so a tile of totals and a tile of first parts determine the single tile of
second parts to search for complements. Candidate pairs are never materialized as rows and a task
searches only three tiles at a time, though the number of lookups is still O(totals * parts).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tieout.operators.joins import lookup_join
from tieout.sizing import get_shuffle_partitions
from tieout.sources.scratch import materialize

AMOUNTS_PER_TILE = 2_000
_CENTS_TYPE = "decimal(31,0)"


def find_two_sums(
    totals: DataFrame,
    parts: DataFrame,
    keys: Sequence[str],
    tile_amounts: int = AMOUNTS_PER_TILE,
) -> DataFrame:
    """Find the ``smaller`` and ``larger`` parts that sum to each ``total`` within a key, if any.

    Both inputs must have the key columns and integer ``cents``. If several pairs sum to a total,
    the one with the smallest difference is returned. An amount can be used for both parts only if
    it occurs in at least two rows.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for row_index, row_tiles in enumerate(zip(*batch.columns[1:])):
                target_sums, first_parts, second_parts, duplicates = (
                    list(map(int, tile.as_py())) for tile in row_tiles
                )
                fits_int64 = (
                    max(map(abs, target_sums + first_parts + second_parts)) < 2**61
                )
                dtype = np.int64 if fits_int64 else object
                first_parts = np.array(first_parts, dtype)
                second_parts = np.array(second_parts, dtype)
                for total in target_sums:
                    upper_bound = (
                        total // 2
                        if total % 2 or total // 2 in duplicates
                        else total // 2 - 1
                    )
                    candidates = first_parts[
                        : np.searchsorted(first_parts, upper_bound, "right")
                    ]
                    complement_indices = np.searchsorted(
                        second_parts, total - candidates
                    ).clip(max=len(second_parts) - 1)
                    matches = candidates[
                        second_parts[complement_indices] == total - candidates
                    ]
                    results += [
                        (row_index, str(total), str(match)) for match in matches[-1:]
                    ]
            if results:
                row_indices, *amount_columns = map(list, zip(*results))
                yield pa.record_batch(
                    [batch[0].take(row_indices), *amount_columns], schema.names
                )

    cents = col("cents").cast(_CENTS_TYPE).alias("cents")
    n_tiles = col("n_tiles")
    all_amounts = totals.select(*keys, cents, lit(False).alias("is_part"))
    all_amounts = all_amounts.union(parts.select(*keys, cents, lit(True)))
    amount_counts = materialize(all_amounts.groupBy(*keys, "is_part", "cents").count())
    # Amounts are often round numbers, so use a modulus coprime to 10 to avoid skewed tiles.
    modulus = 10 * floor(count("*") / (5 * tile_amounts)) + 1
    with_tile_count = lookup_join(
        amount_counts, amount_counts.groupBy(*keys).agg(modulus.alias("n_tiles")), keys
    )
    tile_id = pmod("cents", n_tiles).cast("bigint").alias("tile")
    tiles = materialize(
        with_tile_count.groupBy(*keys, "is_part", "n_tiles", tile_id).agg(
            sort_array(collect_list("cents")).alias("amounts"),
            collect_list(when(col("count") > 1, col("cents"))).alias("repeated"),
        )
    )

    def select_tiles(is_part: bool, name: str, *extra_columns: str) -> DataFrame:
        aliased_columns = col("tile").alias(f"{name}_tile"), col("amounts").alias(name)
        return tiles.filter(col("is_part") == is_part).select(
            *keys, *aliased_columns, *extra_columns
        )

    tile_combinations = (
        tiles.filter("NOT is_part")
        .select(*keys, n_tiles, col("tile").alias("wanted_tile"))
        .withColumn("firsts_tile", explode(sequence(lit(0), n_tiles - 1)))
        .withColumn(
            "seconds_tile", pmod(col("wanted_tile") - col("firsts_tile"), n_tiles)
        )
    )
    search_input = (
        tile_combinations.join(select_tiles(False, "wanted"), [*keys, "wanted_tile"])
        .join(select_tiles(True, "firsts", "repeated"), [*keys, "firsts_tile"])
        .join(select_tiles(True, "seconds"), [*keys, "seconds_tile"])
        .repartition(
            get_shuffle_partitions(totals.sparkSession), *tile_combinations.columns
        )
        .select(struct(*keys).alias("key"), "wanted", "firsts", "seconds", "repeated")
    )
    schema = (
        StructType([search_input.schema["key"]])
        .add("total", "string")
        .add("smaller", "string")
    )
    return (
        search_input.mapInArrow(search_tiles, schema)
        .select(
            "key.*", col("total").cast(_CENTS_TYPE), col("smaller").cast(_CENTS_TYPE)
        )
        .groupBy(*keys, "total")
        .agg(F.max("smaller").alias("smaller"))
        .withColumn("larger", (col("total") - col("smaller")).cast(_CENTS_TYPE))
    )

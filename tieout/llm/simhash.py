"""Near-duplicate detection with SimHash, using pigeonhole blocking to find candidate pairs.

If two fingerprints differ in at most k bits and are split into b blocks, at least b - k blocks
match exactly. Fingerprints are therefore bucketed on every combination of b - k blocks, and the
Hamming distance is verified within each bucket (Manku et al., WWW 2007). No pair within the
distance threshold is missed.

Skew is handled in three places. Identical fingerprints are deduplicated first. Oversized buckets,
such as those from a large cluster of near-duplicates, are split again by the same principle on the
bits that still vary within them. Finally, each task emits a spanning forest of its matching pairs
instead of every pair.

A text with no words has fingerprint zero and is matched like any other. Repeated rows count as
duplicates of each other. A component's id is null only if all of its document ids are null.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tieout.llm.batches import find_run_starts
from tieout.llm.components import connected_components, merge_labels
from tieout.llm.corpus import document_key, text_or_empty
from tieout.operators.joins import lookup_join
from tieout.shipping import ship_package
from tieout.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Buckets larger than this are split again. This distributes the work without affecting results.
BUCKET_ROWS = 4096
_SEED = 42
_BITS = 64
# Blocks are sized so that roughly this many unrelated fingerprints share a bucket.
_EXPECTED_BUCKET_COLLISIONS = 64
_HASH_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return one row per document: doc_id, fingerprint (long) and component_id.

    ``component_id`` is the smallest id in the document's connected component of near-duplicates.
    """
    components = _assign_components(docs, shingle_words, max_distance, max_bucket_rows)
    return components.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one document per component, choosing the smallest id. All columns are kept."""
    components = _assign_components(docs, shingle_words, max_distance, max_bucket_rows)
    min_id_docs = components.filter("key.doc_id <=> component_id")
    canonical_keys = (
        min_id_docs.groupBy("root").agg(F.min("key").alias("key")).select("key")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    canonical_docs = keyed_docs.join(canonical_keys, "key", "left_semi").withColumn(
        "repeat_no", row_number
    )
    return canonical_docs.filter("repeat_no = 1").select("row.*")


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return edges between distinct fingerprints that are within ``max_distance`` bits.

    The edges yield the same connected components as the full set of matching pairs.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"the distance must be from 0 to {_BITS - 1} bits")
    ship_package(fingerprints.sparkSession)
    masks = _block_masks(fingerprints.count(), max_distance)
    initial_bucket = fingerprints.select(
        "fingerprint",
        lit(0).alias("bucket"),
        array(*(lit(mask).cast("long") for mask in masks)).alias("masks"),
    )
    entries = _bucket_by_masks(initial_bucket)
    final_entries = None
    while True:
        oversized_buckets = materialize(
            _find_oversized_buckets(entries, max_distance, max_bucket_rows)
        )
        small_bucket_entries = entries.join(oversized_buckets, "bucket", "left_anti")
        final_entries = (
            small_bucket_entries
            if final_entries is None
            else final_entries.unionByName(small_bucket_entries)
        )
        if oversized_buckets.isEmpty():
            break
        entries = _bucket_by_masks(
            materialize(entries.join(oversized_buckets, "bucket"))
        )
    sorted_entries = final_entries.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_entries.mapInArrow(
        partial(_verify_candidates, max_distance), "one long, other long"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return each document's key and fingerprint, with its component's root and smallest id."""
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = compute_fingerprints(text_or_empty().cast("binary")).alias(
        "fingerprint"
    )
    hashed_docs = materialize(docs.select(document_key().alias("key"), fingerprint))
    distinct_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("key.doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, max_bucket_rows)
    )
    members = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return lookup_join(
        hashed_docs, lookup_join(members, component_ids, ["root"]), ["fingerprint"]
    )


def _block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return a bitmask for each combination of all but ``max_distance`` blocks.

    Larger inputs need more blocks.
    """
    for n_blocks in range(max_distance + 1, _BITS + 1):
        n_matching = n_blocks - max_distance
        if n_fingerprints <= _EXPECTED_BUCKET_COLLISIONS * 2 ** (
            _BITS * n_matching / n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(offset, _BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    unsigned_masks = [
        sum(combination) for combination in combinations(blocks, n_matching)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _bucket_by_masks(entries: DataFrame) -> DataFrame:
    """Emit one entry per mask. Hash collisions are harmless: such buckets are verified together."""
    exploded = entries.select("bucket", "fingerprint", explode("masks").alias("mask"))
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return exploded.select(
        xxhash64("bucket", "mask", masked_bits).alias("bucket"), "fingerprint"
    )


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return the buckets to split, with masks that partition their varying bits into new blocks."""
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("n"), varying_mask.alias("varying")
    )
    oversized_buckets = bucket_stats.filter(
        (col("n") > max_bucket_rows) & (bit_count("varying") > max_distance)
    )
    all_bits = expr(
        f"transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place))"
    )
    varying_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def build_mask(block: int) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, i: i % (max_distance + 1) == block
        )
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return oversized_buckets.select(
        "bucket", array(*map(build_mask, range(max_distance + 1))).alias("masks")
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges from entries that are sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.append(buckets, batch["bucket"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_bucket_start = find_run_starts(buckets)[-1]
        yield _find_spanning_edges(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _find_spanning_edges(buckets, fingerprints, max_distance)


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the same-bucket pairs that are within ``max_distance`` bits.

    Comparisons are vectorized: every entry is compared with the one at offset 1, then 2, and so on.
    """
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    labels = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    n_following = (
        np.searchsorted(buckets, buckets, "right") - np.arange(len(buckets)) - 1
    )
    sort_order = np.argsort(-n_following, kind="stable")
    ordered_bits = bits[sort_order]
    n_active_by_offset = np.cumsum(np.bincount(n_following)[::-1])[::-1]
    for offset in range(1, len(n_active_by_offset)):
        active = sort_order[: n_active_by_offset[offset]]
        distances = np.bitwise_count(
            ordered_bits[: len(active)] ^ bits[active + offset]
        )
        matches = active[distances <= max_distance]
        merge_labels(labels, node_indices[matches], node_indices[matches + offset])
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.record_batch({"one": nodes[non_roots], "other": nodes[labels[non_roots]]})

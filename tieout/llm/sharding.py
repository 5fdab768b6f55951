"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table. Shards claim
their most preferred free slot in round-robin order, so their slot counts differ by at most one, and
adding or removing a shard remaps few slots among the others (Eisenbud et al., NSDI 2016). The
table depends only on the shards, not on the data, and is broadcast: assigning a row takes one hash
and one lookup, with no shuffle.

Rows with equal keys, including null keys, go to the same shard.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, posexplode, struct, xxhash64

from tieout.llm.corpus import nested_literal

DEFAULT_SLOTS = 65_537
# Limits the size of the broadcast table, at eight bytes per slot.
MAX_SLOTS = 2**21


def build_lookup_table(
    shards: Sequence[int], n_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the slot-to-shard lookup table. The order of ``shards`` doesn't affect the result."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("give at least one shard, and none twice")
    if not (len(shards) <= n_slots <= MAX_SLOTS and _is_prime(n_slots)):
        raise ValueError(
            f"the number of slots must be a prime from {len(shards)} to {MAX_SLOTS}"
        )
    table: list[int | None] = [None] * n_slots
    preferences = {shard: _get_offset_and_stride(shard, n_slots) for shard in shards}
    for shard in islice(cycle(sorted(shards)), n_slots):
        slot, stride = preferences[shard]
        while table[slot] is not None:
            slot = (slot + stride) % n_slots
        table[slot] = shard
        preferences[shard] = slot, stride
    return table


def assign_shards(
    docs: DataFrame,
    shards: Sequence[int],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``shard`` column based on the hash of the ``key`` column."""
    shard_by_slot = nested_literal(build_lookup_table(shards, n_slots), "array<int>")
    lookup_table = docs.sparkSession.range(0, 1, 1, 1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    slot = pmod(xxhash64(col(key).cast("string")), n_slots).cast("int")
    data_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.drop("shard").columns
    ]
    keyed_docs = docs.select(slot.alias("slot"), struct(*data_columns).alias("row"))
    return keyed_docs.join(broadcast(lookup_table), "slot").select("row.*", "shard")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Sequence[int],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write the documents to new ``<path>/shard=<n>`` partition directories and read them back.

    Rebalancing writes a small shard as one file and splits a large one across many tasks, so a hot
    key doesn't cause a straggler. Empty shards have no directory.
    """
    sharded_docs = assign_shards(docs, shards, key, n_slots)
    sharded_docs.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _get_offset_and_stride(shard: int, n_slots: int) -> tuple[int, int]:
    """Return a shard's first slot and stride. ``n_slots`` is prime, so any stride visits all slots."""
    shard_hash = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    return shard_hash % n_slots, shard_hash // n_slots % (n_slots - 1) + 1


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )

"""A log-frequency Bloom filter: counts stored as set membership (Talbot and Osborne, ACL 2007).

Counts are quantized to levels on a logarithmic scale, and a key of level q is inserted as the q
events (key, 1) to (key, q). A lookup probes the events in order until one is absent. Most n-grams
occur once, so they cost one event each and their keys are never stored. A level is never
underestimated, and overestimating it by n requires n consecutive false positives.

The filter is range-partitioned by key into shards. Each shard is sized for its own events, and can
be built and probed independently.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tieout.llm.batches import combine

_MIN_BYTES = 64


@dataclass(frozen=True)
class BloomFilterSettings:
    """Quantization and sizing parameters for the filter.

    ``base`` is the ratio between consecutive levels. The defaults give a 1.2% false positive rate.
    """

    base: float = 1.5
    bits_per_event: int = 10
    hashes: int = 4

    def __post_init__(self):
        if self.base < 1.2 or self.bits_per_event < 1 or self.hashes < 1:
            raise ValueError(
                "the base must be at least 1.2, and bits and hashes positive"
            )

    @cached_property
    def thresholds(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1. There are fewer than 256 levels."""
        powers = self.base ** np.arange(int(62 / np.log2(self.base)))
        return np.unique(np.ceil(powers).astype(np.int64))

    @cached_property
    def typical_counts(self) -> np.ndarray:
        """The estimated count per level: the geometric mean of its bounds, or 0 for level 0."""
        min_counts = self.thresholds.astype(float)
        return np.concatenate(
            [[0], np.sqrt(min_counts[:-1] * (min_counts[1:] - 1)), min_counts[-1:]]
        )


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard id, which is monotonically non-decreasing in the key."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def build_shard(
    keys: np.ndarray, counts: np.ndarray, settings: BloomFilterSettings
) -> bytes:
    """Build a shard's packed bit array from distinct keys and their counts."""
    levels = np.searchsorted(settings.thresholds, counts, "right")
    n_bytes = max(_MIN_BYTES, -(-int(levels.sum()) * settings.bits_per_event // 8))
    bits = np.zeros(8 * n_bytes, bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _bit_positions(keys, level, np.uint64(len(bits)), settings):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class CountFilter:
    """An in-memory sharded filter, where shard i is ``content[bounds[i]:bounds[i + 1]]``."""

    content: np.ndarray
    bounds: np.ndarray
    settings: BloomFilterSettings

    @classmethod
    def of_shard(cls, bits: bytes, settings: BloomFilterSettings) -> "CountFilter":
        """Create a filter from a single shard. Lookups are only valid for that shard's keys."""
        return cls(np.frombuffer(bits, np.uint8), np.array([0, len(bits)]), settings)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's level: the number of its consecutive events found in the filter."""
        levels = np.zeros(len(keys), np.uint8)
        shard_ids = get_shard_ids(keys, len(self.bounds) - 1)
        n_bits = 8 * np.diff(self.bounds).astype(np.uint64)
        active_idx = np.arange(len(keys))
        for level in range(1, len(self.settings.thresholds) + 1):
            is_present = np.ones(len(active_idx), np.uint8)
            offsets = self.bounds[shard_ids[active_idx]]
            for positions in _bit_positions(
                keys[active_idx], level, n_bits[shard_ids[active_idx]], self.settings
            ):
                is_present &= self.content[offsets + (positions >> 3)] >> (
                    positions & 7
                ).astype(np.uint8)
            active_idx = active_idx[is_present.view(bool)]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels


def _bit_positions(
    keys: np.ndarray, level: int, n_bits: np.ndarray, settings: BloomFilterSettings
):
    """Yield the events' bit positions for each hash function, using double hashing."""
    hashes = combine(keys, level)
    step = hashes << 32 | hashes >> 32
    for _ in range(settings.hashes):
        yield ((hashes >> 32) * n_bits >> 32).view(np.int64)
        hashes += step

"""Pack tokenised documents into training sequences with bounded-space online best-fit bin packing.

A packer keeps a fixed number of sequences open. Each incoming chunk goes to the open sequence with
the least free space that fits it. If none fits, a new sequence is opened, and if that exceeds the
limit the fullest is closed (Csirik and Johnson, Algorithmica 2001). This takes constant memory and
a single pass.

Chunks are hash-partitioned into independent streams by their position in the corpus, so streams are
balanced and task retries are deterministic. Within a stream, chunks arrive in groups called waves,
each sorted longest first. This leaves about a tenth as much unused space as a random order.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tieout.llm.batches import to_binary, split_batches
from tieout.llm.corpus import document_id, text_or_empty
from tieout.llm.tokens import Codec
from tieout.shipping import ship_package

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 1024
# A wave has two documents per open sequence, since about half need their own sequence.
_WAVE_DOCUMENTS_PER_SEQUENCE = 2
_WAVES_PER_STREAM = 2


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    n_open: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Split documents with ``split_into_chunks`` and assign the chunks with ``pack_chunks``."""
    chunks = split_into_chunks(docs, codec, eos_id, capacity)
    return pack_chunks(chunks, docs.count(), capacity, n_open)


def split_into_chunks(
    docs: DataFrame, codec: Codec, eos_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise documents into one row per chunk: doc_id, piece (0-based), start, length and ids.

    ``eos_id`` is appended to each document, so a null or empty text is one token. Only documents
    that exceed the capacity are split: the first chunk holds the remainder and the rest are full.
    Every input row produces its own chunks, including duplicate rows and rows with a null id.
    """
    codec_bc = codec.shared(docs.sparkSession)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids, bounds = codec_bc.value.encode(batch["text"])
            doc_lengths = np.diff(bounds) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_idx = (
                np.arange(len(doc_indices))
                - (np.cumsum(n_chunks) - n_chunks)[doc_indices]
            )
            stop = (
                doc_lengths[doc_indices]
                - (n_chunks[doc_indices] - 1 - chunk_idx) * capacity
            )
            length = np.minimum(stop, capacity)
            chunk_bounds = np.append(0, np.cumsum(length))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_idx.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": to_binary(
                        np.insert(token_ids, bounds[1:], eos_id), chunk_bounds
                    ),
                }
            )

    texts = docs.select(document_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_and_chunk, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame,
    n_documents: int,
    capacity: int = SEQUENCE_TOKENS,
    n_open: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk (doc_id, piece, length and other columns).

    ``n_documents`` determines the number of streams. Ties in chunk length are broken by id.
    """
    if capacity < 1 or n_open < 1:
        raise ValueError(
            "the capacity and the number of open sequences must be positive"
        )
    ship_package(chunks.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for stream, length in zip(
                batch["stream"].to_pylist(), batch["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFitPacker(capacity, n_open)
                sequence, offset = packer.place(length)
                sequence_ids.append(sequence * n_streams + stream)
                offsets.append(offset)
            assignments = {
                "sequence_id": np.int64(sequence_ids),
                "offset": np.int64(offsets),
            }
            yield pa.record_batch({"row": batch["row"], **assignments})

    n_waves = max(1, math.ceil(n_documents / (_WAVE_DOCUMENTS_PER_SEQUENCE * n_open)))
    n_streams = math.ceil(n_waves / _WAVES_PER_STREAM)
    wave = pmod(xxhash64("doc_id", "piece", "length"), n_waves)
    rows = chunks.drop("sequence_id", "offset").select(
        (wave % n_streams).alias("stream"),
        wave.alias("wave"),
        "length",
        struct("*").alias("row"),
    )
    sorted_rows = rows.repartition("stream").sortWithinPartitions(
        "stream", "wave", desc("length"), "row.doc_id", "row.piece"
    )
    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_rows.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: sequence_id, ids, and its chunks' doc_ids and lengths in order."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class BestFitPacker:
    """A best-fit bin packer for one stream, with open sequences indexed by free space.

    Bit n of ``_spaces`` is set while some open sequence has room for exactly n tokens. The best fit
    is the lowest set bit at or above the chunk length, and the fullest is the lowest bit overall.
    """

    def __init__(self, capacity: int, n_open: int):
        self._capacity = capacity
        self._vacancies = n_open
        self._spaces = 0
        self._by_space: dict[int, list[int]] = {}
        self._n_started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence number and the chunk's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have from 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence = self._take(free_space)
        else:
            free_space = self._capacity
            sequence = self._n_started
            self._n_started += 1
        if free_space > length:
            if not self._vacancies:
                self._take(_lowest_set_bit(self._spaces))
            self._keep_open(sequence, free_space - length)
        return sequence, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        sequence = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._vacancies += 1
        return sequence

    def _keep_open(self, sequence: int, free_space: int) -> None:
        self._by_space.setdefault(free_space, []).append(sequence)
        self._spaces |= 1 << free_space
        self._vacancies -= 1


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1

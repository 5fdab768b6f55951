import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.llm.test_tokens import codec, library
from tests.support import assert_same_rows, collect_sorted_rows
from tieout.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from tieout.llm.queries import BYTE_TOKENIZER, packed_sequences, read_documents
from tieout.sources.tables import create_small_df


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = library(BYTE_TOKENIZER).encode(
            text or "", add_special_tokens=False
        ).ids + [2]
        stops = range(len(ids), 0, -capacity)[::-1]
        for index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, index, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def collect_validated_sequences(packed, capacity):
    """Return each sequence's chunks in order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(packed.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(prev.length for prev in sequences[chunk.sequence_id])
        assert chunk.offset + chunk.length <= capacity
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@pytest.mark.parametrize("n_open", [1, 3, 50])
def test_best_fit_packer_matches_linear_search(n_open):
    rng, packer, bin_loads = Random(n_open), BestFitPacker(100, n_open), []
    for _ in range(3000):
        length = rng.randint(1, 100)
        best_load = max((load for load in bin_loads if load + length <= 100), default=0)
        assert packer.place(length)[1] == best_load
        if best_load:
            bin_loads.remove(best_load)
        if best_load + length < 100:
            bin_loads = sorted(bin_loads)[: n_open - 1] + [best_load + length]


def test_edge_case_documents_are_chunked_packed_and_assembled(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "a" + " a" * (n - 2)) for n in (63, 64, 65, 128, 129)),
    ]
    docs = with_conflicting_columns(documents(spark, rows, 1))
    packed = pack_documents(
        docs, codec(BYTE_TOKENIZER), 2, capacity=64, n_open=2
    ).cache()
    assert_same_rows(packed.drop("sequence_id", "offset"), reference_chunks(rows, 64))
    expected = [
        (
            sequence_id,
            b"".join(chunk.ids for chunk in chunks),
            [chunk.doc_id for chunk in chunks],
        )
        for sequence_id, chunks in collect_validated_sequences(packed, 64).items()
    ]
    assert_same_rows(assemble_sequences(packed).drop("lengths"), expected)
    packed.unpersist()


def test_multi_stream_packing_is_efficient_and_independent_of_row_order(spark):
    rng = Random(0)
    rows = [(n, 0, int(rng.lognormvariate(6.5, 1)) % 1024 + 1) for n in range(20_000)]
    chunks = create_small_df(spark, rows, "doc_id long, piece int, length long")
    packed = pack_chunks(chunks, len(rows))
    assert (
        len(collect_validated_sequences(packed, 1024))
        < 1.02 * sum(row[2] for row in rows) / 1024
    )
    assert_same_rows(pack_chunks(chunks.repartition(3), len(rows)), packed)


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), codec(BYTE_TOKENIZER), 2).isEmpty()


def test_query_matches_reference_tokenizer_and_packs_efficiently(spark, tiny_data):
    rows = collect_sorted_rows(
        read_documents(spark, tiny_data).select("doc_id", "text")
    )
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(rows, 1024)
    ]
    packed = packed_sequences(spark, tiny_data)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert (
        len(collect_validated_sequences(packed, 1024))
        < 1.02 * sum(chunk[3] for chunk in expected) / 1024
    )

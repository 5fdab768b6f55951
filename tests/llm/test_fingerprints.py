import hashlib
import struct

from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from tieout.llm.fingerprints import (
    LANES,
    delete_paragraphs,
    fingerprint,
    fingerprint_documents,
    from_hex,
    insert_paragraphs,
    tanimoto_similarity,
    to_hex,
)


def brute_force_fingerprint(text):
    sums = [0] * LANES
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(LANES):
            top_bits = (
                xxh64_intdigest(digest, xxh64_intdigest(struct.pack("<i", lane), 42))
                >> 59
            )
            sums[lane] += (top_bits - 32 * (top_bits >= 16)) | 1
    return "".join(f"{total % 2**16:04x}" for total in sums)


def of(*paragraphs):
    return fingerprint(lit("\n".join(map(str, paragraphs))))


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_fingerprints_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a\n\nb\n"),
        (2, "\n\n"),
        (3, "wraps around\n" * 5_000),
    ]
    docs = fingerprint_documents(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, brute_force_fingerprint(text)) for doc_id, text in rows]
    assert_same_rows(docs.select("doc_id", to_hex(col("fingerprint"))), expected)
    assert "Python" not in get_physical_plan(docs)
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    assert values(
        spark, of("a", "b", "a") == of("b", "a", "a"), of("a", "a") != of("a")
    ) == [1, 1]


def test_incremental_update_matches_full_recompute(spark):
    stored = from_hex(to_hex(of("kept", "old", "old", *["many"] * 4_000)))
    updated = insert_paragraphs(delete_paragraphs(stored, lit("old\nmany")), lit("new"))
    emptied = delete_paragraphs(of("a", "b"), lit("b\na"))
    recomputed = of("new", "kept", "old", *["many"] * 3_999)
    assert values(spark, updated == recomputed, emptied == of("")) == [True, True]


def test_tanimoto_similarity_approximates_paragraph_jaccard(spark):
    shifts = [0, 10, 30, 45, 60]
    scores = values(
        spark,
        *(tanimoto_similarity(of(*range(60)), of(*range(n, n + 60))) for n in shifts),
    )
    assert scores[0] == 1 and min(scores) >= 0
    assert all(
        abs(score - (60 - n) / (60 + n)) < 0.1 for score, n in zip(scores, shifts)
    )
    assert values(
        spark, tanimoto_similarity(of(""), of("")), tanimoto_similarity(of(""), of("a"))
    ) == [1, 0]

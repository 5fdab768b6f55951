"""Document fingerprints based on a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of these vectors
modulo a power of two (Bellare and Micciancio, Eurocrypt 1997). It depends on how often each
paragraph occurs but not on their order. Inserting or deleting a paragraph adds or subtracts its
vector, without reading the rest of the document.

The entries of a paragraph's vector are small and centred on zero. Vectors of different paragraphs
are therefore nearly orthogonal, so two fingerprints also give an estimate of paragraph overlap.
The trade-off is that the hash resists accidental collisions but not adversarial ones.

A paragraph is a non-empty line. Null, empty and newline-only texts all have a zero fingerprint.
Everything is a column expression evaluated per row, so duplicate rows and null ids need no special
handling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftright,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tieout.llm.corpus import once

LANES = 256
LANE_BITS = 16
_ENTRY_BITS = 5
_MODULUS = 2**LANE_BITS
_HEX_DIGITS_PER_LANE = LANE_BITS // 4


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each document's text."""
    return docs_df.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """Compute the text's fingerprint as ``LANES`` signed integers of ``LANE_BITS`` bits each."""
    paragraphs = array_remove(split(coalesce(text.cast("string"), lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_vector(acc: Column, digest: Column) -> Column:
        return transform(
            acc, lambda total, lane_idx: total + _projection_entry(digest, lane_idx)
        )

    zero_vector = array_repeat(lit(0).cast("long"), LANES)
    return transform(aggregate(digests, zero_vector, add_vector), _signed_mod)


def insert_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return zip_with(
        base_fingerprint,
        fingerprint(text),
        lambda lane, delta: _signed_mod(lane + delta),
    )


def delete_paragraphs(base_fingerprint: Column, text: Column) -> Column:
    """Return the fingerprint after deleting one occurrence of each paragraph in ``text``."""
    return zip_with(
        base_fingerprint,
        fingerprint(text),
        lambda lane, delta: _signed_mod(lane - delta),
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Estimate paragraph-level Jaccard similarity, from 0 to 1, given two fingerprints.

    This is the Tanimoto coefficient of the vectors: 1 if and only if they are equal, and typically
    below 0.1 for unrelated texts.
    """
    squared_distance = _array_sum(
        zip_with(left, right, lambda a, b: (a - b).cast("long") * (a - b))
    )
    dot_product = _array_sum(zip_with(left, right, lambda a, b: a.cast("long") * b))
    similarity = once(
        greatest(dot_product, lit(0)), lambda dot: dot / (dot + squared_distance)
    )
    return when(left == right, 1.0).otherwise(similarity)


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hexadecimal string."""
    hex_lanes = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, _MODULUS)), _HEX_DIGITS_PER_LANE, "0")
    )
    return lower(array_join(hex_lanes, ""))


def from_hex(text: Column) -> Column:
    """Decode a fingerprint encoded by ``to_hex``."""
    hex_lanes = regexp_extract_all(text, lit(f".{{{_HEX_DIGITS_PER_LANE}}}"), 0)
    return transform(
        hex_lanes, lambda lane: _signed_mod(conv(lane, 16, 10).cast("long"))
    )


def _projection_entry(digest: Column, lane_idx: Column) -> Column:
    """Hash to an odd integer from -15 to 15. Using only odd values makes the mean exactly zero."""
    return shiftright(xxhash64(lane_idx, digest), 64 - _ENTRY_BITS).bitwiseOR(1)


def _signed_mod(total: Column) -> Column:
    """Return the remainder modulo ``_MODULUS`` that is closest to zero."""
    return (pmod(total + _MODULUS // 2, _MODULUS) - _MODULUS // 2).cast("int")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, x: total + x)

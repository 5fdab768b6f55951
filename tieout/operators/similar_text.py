"""Fuzzy join on edit distance, without an all-pairs comparison."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    floor,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from tieout.operators.joins import lookup_join
from tieout.sources.scratch import materialize

# If one side of a block has at most this many strings, comparing all pairs is cheaper than
# generating signatures.
_SMALL_BLOCK_THRESHOLD = 8


def find_similar_texts(
    left_df: DataFrame,
    right_df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    max_edits: int,
) -> DataFrame:
    """Find the distinct string pairs in each block with an edit distance of at most ``max_edits``.

    Returns the blocking keys, ``left_text``, ``right_text`` and ``distance``. Only strings that
    share a signature are compared, and both signature schemes guarantee that a match shares one:

    * segments: if the right string is split into ``max_edits + 1`` segments, one occurs unchanged
      at about the same position in the left string (Li et al., "Pass-Join", 2011);
    * deletion variants: deleting up to ``max_edits`` characters from each string yields a common
      variant (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).

    Segments are cheap but may be shared by many strings. Deletion variants are selective but
    numerous. A string uses variants once its block has more candidates than it has variants, so
    the work per string is bounded by its length regardless of block size.
    """
    side_dfs = [
        df.select(
            *block_keys,
            col(text_col).alias("text"),
            lit(df is left_df).alias("is_left")
        )
        for df in (left_df, right_df.alias("right"))
    ]
    texts_df = (
        side_dfs[0].union(side_dfs[1]).dropna(subset=[*block_keys, "text"]).distinct()
    )
    min_side_count = least(count_if("is_left"), count_if(~col("is_left")))
    sizes_df = (
        texts_df.groupBy(*block_keys)
        .agg(min_side_count.alias("partners"))
        .filter(col("partners") > 0)
    )
    texts_df = materialize(lookup_join(texts_df, sizes_df, block_keys, "inner"))

    probe_df = _generate_signatures(
        texts_df.filter("is_left"), block_keys, max_edits, max_edits, "left_text"
    )
    index_df = _generate_signatures(
        texts_df.filter(~col("is_left")), block_keys, max_edits, 0, "right_text"
    )
    distance = levenshtein("left_text", "right_text", max_edits)
    return (
        lookup_join(probe_df, index_df, [*block_keys, "signature"], "inner")
        .select(*block_keys, "left_text", "right_text", distance.alias("distance"))
        .filter(col("distance") >= 0)
        .distinct()
    )


def _generate_signatures(
    df: DataFrame,
    block_keys: Sequence[str],
    max_edits: int,
    max_len_diff: int,
    output_col: str,
) -> DataFrame:
    """Return one row per string and signature, covering right strings within ``max_len_diff`` in length."""
    length = F.length("text")
    max_variant_len = floor(F.pow("partners", 1 / max(max_edits, 1)))
    is_small_block = col("partners") <= _SMALL_BLOCK_THRESHOLD

    segments = when(is_small_block, array(lit(0))).otherwise(
        _candidate_substrings(col("text"), max_edits, max_len_diff)
    )
    segment_sigs_df = df.filter(
        is_small_block | (length + max_len_diff > max_variant_len)
    )
    segment_sigs_df = segment_sigs_df.select(
        *block_keys, "text", explode(segments).alias("signature")
    )

    variants_df = _generate_deletion_variants(
        df.filter(~is_small_block & (length - max_len_diff <= max_variant_len)),
        max_edits,
    )
    variant_sigs_df = variants_df.select(
        *block_keys, "text", xxhash64("rest").alias("signature")
    )
    return segment_sigs_df.union(variant_sigs_df).withColumnRenamed("text", output_col)


def _candidate_substrings(text: Column, max_edits: int, max_len_diff: int) -> Column:
    """Return hashes of the substrings that could equal a segment of a right string.

    At least one unchanged segment is preceded by exactly as many edits as segments, which bounds
    its shift relative to both ends of the string.
    """
    offsets = range(-max_len_diff, max_len_diff + 1)
    alignments = [
        [len_diff, segment, shift]
        for len_diff, segment, shift in product(offsets, range(max_edits + 1), offsets)
        if abs(shift) <= segment and abs(len_diff - shift) <= max_edits - segment
    ]

    def hash_substring(alignment: Column) -> Column:
        length = F.length(text) - alignment[0]
        segment = alignment[1]
        shift = alignment[2]
        start, end = (
            (length * boundary / (max_edits + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        return xxhash64(length, segment, text.substr(start + shift + 1, end - start))

    return array_distinct(transform(lit(alignments), hash_substring))


def _generate_deletion_variants(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate every variant with up to ``max_edits`` characters deleted, in the ``rest`` column.

    Deleting past the end of the string is a no-op.
    """
    variants_df = df.withColumns({"rest": col("text"), "at": lit(1)})
    for _ in range(max_edits):
        variants_df = variants_df.withColumn(
            "at", explode(sequence("at", F.length("rest") + 1))
        )
        variants_df = variants_df.withColumn("rest", overlay("rest", lit(""), "at", 1))
    return variants_df

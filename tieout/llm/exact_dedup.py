"""Exact deduplication that drops copies of the most frequent texts before the shuffle.

Shuffling by digest sends all copies of a text to one task, causing skew: one text may be a third
of a corpus. Frequent digests are therefore found first using Misra-Gries summaries. An exact count
verifies them and selects the id to keep for each. These ids are broadcast, the other copies are
filtered out map-side, and only the remaining rows are shuffled.

Texts are compared by SHA-256 digest, with null treated as empty. Among duplicates, the row with the
largest ``doc_id`` is kept. Null ids rank last, and exactly one row is kept in a tie.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    inline,
    lit,
    lower,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from tieout.llm.corpus import document_id, text_or_empty
from tieout.sources.scratch import materialize

MISRA_GRIES_COUNTERS = 20_000
# Per-task summaries are first merged into this many groups, so no single task reads them all.
_MERGE_GROUPS = 64


def find_exact_duplicates(
    docs_df: DataFrame, n_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return one row per document with doc_id, keep_id, group_size, kept and text_sha256."""
    digests_df = _materialize_digests(docs_df)
    joined_df = _join_keep_ids(
        digests_df, find_frequent_digests(digests_df, n_counters)
    )
    known_duplicates_df = joined_df.filter(_is_known_duplicate()).withColumn(
        "kept", lit(False)
    )

    rank_window = _digest_window_by_id_desc()
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = joined_df.filter(~_is_known_duplicate()).withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    sha256 = lower(F.hex("digest")).alias("text_sha256")
    return ranked_df.unionByName(known_duplicates_df).select(
        "doc_id", "keep_id", "group_size", "kept", sha256
    )


def drop_exact_duplicates(
    docs_df: DataFrame, n_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Deduplicate documents by text, preserving all columns."""
    keep_ids_df = find_frequent_digests(_materialize_digests(docs_df), n_counters)
    hashed_df = docs_df.select(document_id(), _digest(), struct("*").alias("row"))
    remaining_df = _join_keep_ids(hashed_df, keep_ids_df).filter(~_is_known_duplicate())
    ranked_df = remaining_df.select(
        "row", row_number().over(_digest_window_by_id_desc()).alias("rank")
    )
    return ranked_df.filter("rank = 1").select("row.*")


def find_frequent_digests(
    digests_df: DataFrame, n_counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return the duplicate digests found by Misra-Gries, with their exact keep_id and group_size.

    The result has at most ``n_counters`` rows regardless of input size, and includes every digest
    that accounts for more than ``7 / n_counters`` of the input rows.

    Spark's frequent-items aggregate is the mergeable Misra-Gries summary: each task keeps a fixed
    number of counters and, when they run out, decrements them all and evicts those that reach zero.
    """
    summaries_df = (
        digests_df.select(
            F.hex("digest").alias("item"), spark_partition_id().alias("task")
        )
        .groupBy(col("task") % _MERGE_GROUPS)
        .agg(expr(f"approx_top_k_accumulate(item, {n_counters:d}) AS summary"))
    )
    # Spark can't merge an empty set of summaries; grouping by a constant avoids that case.
    combine_expr = expr(f"approx_top_k_combine(summary, {n_counters:d}) AS summary")
    merged_df = summaries_df.groupBy(lit("all")).agg(combine_expr)
    top_k_df = merged_df.select(
        inline(expr(f"approx_top_k_estimate(summary, {n_counters:d})"))
    )
    candidates_df = top_k_df.select(unhex("item").alias("digest"))
    exact_counts_df = (
        digests_df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(exact_counts_df.filter("group_size > 1"))


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _materialize_digests(docs_df: DataFrame) -> DataFrame:
    return materialize(docs_df.select(document_id(), _digest()))


def _join_keep_ids(df: DataFrame, keep_ids_df: DataFrame) -> DataFrame:
    return df.join(broadcast(keep_ids_df), "digest", "left")


def _is_known_duplicate() -> Column:
    return col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(col("keep_id"))


def _digest_window_by_id_desc() -> WindowSpec:
    return Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))

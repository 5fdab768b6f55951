"""Remove blocks of lines duplicated from earlier documents, using pairwise alignment.

Candidate pairs come from shared line hashes. A rare line is evidence of copying, so each document
containing it is paired with the previous and the earliest such document. If a line is too frequent
to sort its documents, each is still paired with the earliest, which catches mass duplication. As
those candidates may not contain a block's lines contiguously, a document is also paired with the
earliest source of the shortest runs of ``min_block_chars`` that start or end at each line. These
runs cover every long enough block, yet each line adds at most four candidates per document instead
of every document that contains it.

Each pair is aligned with patience diff, whose crossing anchors also identify moved blocks. A block
is a run of matched lines that are consecutive in both documents. Blocks of at least
``min_block_chars`` are removed from the later document. So are common runs that the alignment
misses because their lines repeat and provide no anchor. Only hashes of common lines are shuffled.

A shorter block is removed if the document is a full duplicate of an earlier one, or if the block
contains boilerplate: a line of at least ``BOILERPLATE_WORDS`` words that appears under at least
``BOILERPLATE_DOC_THRESHOLD`` distinct ids. Other short blocks, such as a lone brace or greeting,
are not evidence of copying and are kept.

"Earlier" means a smaller ``doc_id``. Lines are trimmed before comparison. Blank lines neither match
nor interrupt a block, and are removed only with an enclosing block. Duplicates within a document
are kept. Rows with a null id are excluded from matching, rows with the same id aren't compared with
each other, duplicate rows get the same result, and a null text stays null.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    flatten,
    greatest,
    lag,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tieout.llm.corpus import document_key, once, text_or_empty
from tieout.llm.patience import align_with_moves
from tieout.operators.joins import lookup_join
from tieout.shipping import ship_package
from tieout.sources.scratch import materialize

MIN_BLOCK_CHARS = 50
RARE_LINE_MAX_OCCURRENCES = 100
BOILERPLATE_WORDS = 3
BOILERPLATE_DOC_THRESHOLD = 10

_KEY_DDL = "key struct<doc_id: long, text_hash: long>"


def remove_repeated_blocks(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    rare_copies: int = RARE_LINE_MAX_OCCURRENCES,
) -> DataFrame:
    """Remove duplicate blocks from each document and record them in ``removed_blocks``.

    Each entry has first_line and last_line (0-based, in the original text) and the source_id of the
    earlier document. Blocks from different sources may overlap. A full duplicate is left empty.
    """
    block = struct("first_line", "last_line", "source_id")
    blocks = _find_duplicate_blocks(docs, min_block_chars, rare_copies)
    blocks_by_doc = materialize(
        blocks.groupBy("key").agg(collect_set(block).alias("blocks"))
    )
    rows = docs.drop("removed_blocks")
    rows = rows.select(document_key().alias("key"), struct("*").alias("row"))
    text = col("row.text").cast("string")
    blocks = col("blocks")
    deduped_text = when(blocks.isNull(), text).otherwise(_remove_blocks(text, blocks))
    deduped_docs = rows.join(blocks_by_doc, "key", "left").select(
        col("row").withField("text", deduped_text).alias("row"),
        sort_array(coalesce(blocks, F.array())).alias("removed_blocks"),
    )
    return deduped_docs.select("row.*", "removed_blocks")


def _find_duplicate_blocks(
    docs: DataFrame, min_block_chars: int, rare_copies: int
) -> DataFrame:
    """Return one row per block to remove: key, source_id, first_line and last_line."""
    ship_package(docs.sparkSession)
    shared_lines = _find_shared_lines(docs, min_block_chars)
    pairs = _get_common_lines_per_pair(
        shared_lines, _find_candidate_pairs(shared_lines, min_block_chars, rare_copies)
    )
    line_arrays = pairs.select(
        "key",
        col("source.doc_id").alias("source_id"),
        col("source_lines.hash").alias("source_hashes"),
        col("source_lines.rank").alias("source_ranks"),
        *("lines.hash", "lines.rank", "lines.line_no", "lines.n_chars"),
    )
    aligned_blocks = line_arrays.mapInArrow(
        partial(_align_pairs, min_block_chars),
        f"{_KEY_DDL}, source_id long, first_line long, last_line long",
    )
    return aligned_blocks.unionByName(
        _find_short_duplicates(shared_lines, min_block_chars)
    )


def _find_shared_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the lines that appear under more than one document id.

    ``rank`` is a line's index among its document's ``n_lines`` non-blank lines. For boilerplate
    lines, ``n_chars`` is raised to ``min_chars``.
    """

    def add_line_count(lines: Column) -> Column:
        return transform(lines, lambda line: line.withField("n_lines", size(lines)))

    numbered_lines = transform(
        split(text_or_empty(), "\n"),
        lambda line, line_no: struct(
            line_no.alias("line_no"), btrim(line, lit(" \t\r")).alias("content")
        ),
    )
    non_blank = once(
        F.filter(numbered_lines, lambda line: line["content"] != ""), add_line_count
    )
    n_chars = length("line.content")
    n_words = regexp_count("line.content", lit(r"\p{L}\S*"))
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        document_key().alias("key"), "text"
    )
    lines = materialize(
        keyed_docs.select("key", posexplode(non_blank).alias("rank", "line")).select(
            "key",
            "rank",
            "line.line_no",
            "line.n_lines",
            xxhash64("line.content").alias("hash"),
            n_chars.alias("n_chars"),
            ((n_chars < min_chars) & (n_words >= BOILERPLATE_WORDS)).alias("is_phrase"),
        )
    )
    hash_stats = lines.groupBy("hash").agg(
        F.min("key.doc_id").alias("first_id"),
        F.max("key.doc_id").alias("last_id"),
        count("*").alias("n_copies"),
    )
    shared_hashes = hash_stats.filter("first_id < last_id").drop("last_id")
    phrases = lines.filter("is_phrase").groupBy("hash")
    phrases = phrases.agg(count_distinct("key.doc_id").alias("n_holders"))
    boilerplate = phrases.filter(col("n_holders") >= BOILERPLATE_DOC_THRESHOLD)
    # Materialize, as Spark can't split a skewed line hash across tasks if two joins share a shuffle.
    shared_hashes = materialize(lookup_join(shared_hashes, boilerplate, ["hash"]))
    weight = when(col("n_holders").isNull(), col("n_chars")).otherwise(min_chars)
    shared_lines = lookup_join(lines, shared_hashes, ["hash"], "inner").withColumn(
        "n_chars", weight
    )
    return materialize(shared_lines.drop("is_phrase", "n_holders").distinct())


def _find_short_duplicates(shared_lines: DataFrame, min_chars: int) -> DataFrame:
    """Return one block for each document under ``min_chars`` whose lines equal an earlier one's."""
    short_lines = shared_lines.filter(greatest("n_lines", "n_chars") < min_chars)
    fingerprints = short_lines.groupBy("key").agg(
        xxhash64(sort_array(collect_list(struct("rank", "hash")))).alias("hash"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        ((count("*") == F.max("n_lines")) & (F.sum("n_chars") < min_chars)).alias(
            "is_whole"
        ),
    )
    duplicates = _match_earliest_source(materialize(fingerprints.filter("is_whole")))
    return duplicates.select("key", "source_id", "first_line", "last_line")


def _find_candidate_pairs(
    shared_lines: DataFrame, min_chars: int, rare_copies: int
) -> DataFrame:
    """Return distinct (key, source_id) pairs linking documents to earlier overlapping ones."""
    previous_id = lag("key.doc_id").over(Window.partitionBy("hash").orderBy("key"))
    rare_lines = shared_lines.filter(col("n_copies") <= rare_copies)
    adjacent_pairs = rare_lines.select("key", previous_id.alias("source_id"))
    pairs = adjacent_pairs.union(shared_lines.select("key", "first_id"))
    pairs = pairs.union(_find_run_sources(shared_lines, min_chars))
    return pairs.filter("source_id < key.doc_id").distinct()


def _find_run_sources(shared_lines: DataFrame, min_chars: int) -> DataFrame:
    """Pair each document key with the earliest source of each of its shortest multi-line runs."""
    sorted_lines = sort_array(collect_list(struct("rank", "hash", "n_chars")))
    line_arrays = (
        shared_lines.groupBy("key")
        .agg(sorted_lines.alias("lines"))
        .filter(size("lines") > 1)
    )
    line_arrays = line_arrays.select("key", "lines.hash", "lines.rank", "lines.n_chars")
    runs = line_arrays.mapInArrow(
        partial(_hash_runs, min_chars), f"{_KEY_DDL}, hash long"
    )
    return _match_earliest_source(materialize(runs)).select("key", "source_id")


def _match_earliest_source(df: DataFrame) -> DataFrame:
    """Return rows whose ``hash`` appears under an earlier id, with the earliest as ``source_id``."""
    hash_stats = df.groupBy("hash").agg(
        F.min("key.doc_id").alias("source_id"), F.max("key.doc_id").alias("last_id")
    )
    shared_hashes = hash_stats.filter("source_id < last_id").drop("last_id")
    return lookup_join(df, shared_hashes, ["hash"], "inner").filter(
        "source_id < key.doc_id"
    )


def _get_common_lines_per_pair(
    shared_lines: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the common lines of each (key, source) pair as sorted ``lines`` and ``source_lines``.

    The shorter document's lines are looked up in the longer one, so a long document that appears in
    many pairs isn't replicated for each of them.
    """
    line = struct("rank", "line_no", "hash", "n_chars")
    line_index = materialize(
        shared_lines.groupBy("key", "hash").agg(collect_list(line).alias("lines"))
    )
    sizes = line_index.groupBy("key").count()
    sources = sizes.selectExpr(
        "key.doc_id AS source_id", "key AS source", "count AS source_count"
    )
    pairs = lookup_join(
        lookup_join(candidates, sources, ["source_id"], "inner"),
        sizes,
        ["key"],
        "inner",
    )

    def swap_unless(condition: Column, first: str, second: str) -> list[Column]:
        orderings = ((first, second), (second, first))
        return [when(condition, col(a)).otherwise(col(b)) for a, b in orderings]

    short_key, long_key = swap_unless(
        col("count") <= col("source_count"), "key", "source"
    )
    pairs = pairs.select(
        "key", "source", short_key.alias("short"), long_key.alias("long")
    )
    probes = lookup_join(
        pairs, line_index.toDF("short", "hash", "in_short"), ["short"], "inner"
    )
    matches = lookup_join(
        probes, line_index.toDF("long", "hash", "in_long"), ["long", "hash"], "inner"
    )
    target_lines, source_lines = (
        sort_array(flatten(collect_list(lines)))
        for lines in swap_unless(col("short") == col("key"), "in_short", "in_long")
    )
    return matches.groupBy("key", "source").agg(
        target_lines.alias("lines"), source_lines.alias("source_lines")
    )


def _hash_runs(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row in zip(*batch.columns):
            key, *line_arrays = (value.as_py() for value in row)
            runs = _shortest_runs(min_chars, *line_arrays)
            hashes = {run_hash for start, stop, run_hash in runs if stop - start > 1}
            records += ({"key": key, "hash": run_hash} for run_hash in hashes)
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _shortest_runs(
    min_chars: int, hashes: list[int], ranks: list[int], n_chars: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the shortest runs of at least ``min_chars`` that start or end at each line.

    Runs are yielded in order as (start, stop, hash). Using only the runs that start at each line
    could miss short lines at the end of a block.
    """
    offsets = [0, *accumulate(n_chars)]
    for _, segment in groupby(range(len(ranks)), lambda idx: ranks[idx] - idx):
        indices, spans = list(segment), set()
        for idx in indices:
            spans.add((idx, bisect_left(offsets, offsets[idx] + min_chars, idx + 1)))
            latest_start = (
                bisect_right(offsets, offsets[idx + 1] - min_chars, hi=idx + 1) - 1
            )
            spans.add((latest_start, idx + 1))
        for start, stop in sorted(spans):
            if indices[0] <= start and stop <= indices[-1] + 1:
                yield start, stop, xxh64_intdigest(
                    array("q", hashes[start:stop])
                ) - 2**63


def _align_pairs(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row in zip(*batch.columns):
            key, source_id, *line_arrays = (value.as_py() for value in row)
            records += (
                {
                    "key": key,
                    "source_id": source_id,
                    "first_line": first,
                    "last_line": last,
                }
                for first, last in _find_block_ranges(min_chars, *line_arrays)
            )
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _find_block_ranges(
    min_chars: int,
    source_hashes: list[int],
    source_ranks: list[int],
    hashes: list[int],
    ranks: list[int],
    line_nos: list[int],
    n_chars: list[int],
) -> Iterator[tuple[int, int]]:
    """Yield the first and last line, in the later document, of each block of ``min_chars`` or more.

    Common runs that the alignment misses are merged into one block where they overlap.
    """

    def get_run_key(indexed_match: tuple[int, tuple[int, int]]) -> tuple[int, int]:
        match_no, (source_idx, target_idx) = indexed_match
        return source_ranks[source_idx] - match_no, ranks[target_idx] - match_no

    remaining = set(range(len(hashes)))
    for _, matches in groupby(
        enumerate(align_with_moves(source_hashes, hashes)), get_run_key
    ):
        indices = [target_idx for _, (_, target_idx) in matches]
        if sum(n_chars[idx] for idx in indices) >= min_chars:
            remaining.difference_update(indices)
            yield line_nos[indices[0]], line_nos[indices[-1]]
    if not remaining or sum(n_chars) < min_chars:
        return

    chars_by_hash = dict(zip(hashes, n_chars))
    source_chars = [chars_by_hash[line_hash] for line_hash in source_hashes]
    source_runs = _shortest_runs(min_chars, source_hashes, source_ranks, source_chars)
    source_run_hashes = {run_hash for _, _, run_hash in source_runs}
    spans: list[list[int]] = []
    for start, stop, run_hash in _shortest_runs(min_chars, hashes, ranks, n_chars):
        if run_hash not in source_run_hashes or remaining.isdisjoint(
            range(start, stop)
        ):
            continue
        if spans and start < spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    yield from ((line_nos[start], line_nos[stop - 1]) for start, stop in spans)


def _remove_blocks(text: Column, blocks: Column) -> Column:
    removed_line_nos = flatten(
        transform(blocks, lambda b: sequence(b["first_line"], b["last_line"]))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(
            sequence(lit(0).cast("long"), size(lines) - 1), removed_line_nos
        )
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return once(split(text, "\n"), join_remaining_lines)

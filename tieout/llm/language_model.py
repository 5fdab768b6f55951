"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Training counts every n-gram in every document. Tasks pre-aggregate their counts and emit one packed
row per filter shard, so a frequent n-gram takes only one entry per task. Each shard is built by a
single task. The filter grows with the corpus, by about two bytes per distinct n-gram.

For scoring, a filter of at most ``broadcast_bytes`` is broadcast and no text is shuffled. A larger
filter is partitioned into sections of contiguous shards, and the keys are shuffled to their
sections. Both strategies give the same scores. Packed rows get smaller and more numerous as the
filter grows, so tasks always unpack them in batches rather than row by row.

An exact unigram score is also returned as a baseline. Counts for the most frequent tokens are
broadcast, and the rest are looked up with a join.

A null or empty text consists of just the end token. Duplicate rows are each counted and scored. A
model trained on an empty corpus has one outcome, the unknown token, and scores every text 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from tieout.llm.batches import to_binary, from_binary, find_run_starts, split_batches
from tieout.llm.bloom import (
    CountFilter,
    BloomFilterSettings,
    build_shard,
    get_shard_ids,
)
from tieout.llm.corpus import document_id, text_or_empty
from tieout.llm.ngrams import CodedTexts, Ngrams, KeyCounter, is_unigram, extract_ngrams
from tieout.shipping import ship_package
from tieout.sizing import get_shuffle_partitions
from tieout.sources.scratch import materialize

BROADCAST_BYTES = 128 * 2**20
# Maximum number of exact token counts to broadcast, at 16 bytes per token.
FREQUENT_TOKENS = 2**18
# Additive smoothing constant, applied to every token including the unknown token.
_PSEUDO_COUNT = 0.5
# Workers also hold the filter in memory, so they read texts and flush counts in small batches.
_SLICE_BYTES = 2**20
_ENTRIES_PER_FLUSH = 2**19
# Counts are serialized as one byte each. This sentinel means "read the next of large_counts".
_LARGE_COUNT = 255
# When the filter isn't broadcast: maximum filter bytes per task and key bytes per lookup batch.
_SECTION_BYTES = 8 * 2**20
_LOOKUP_REQUEST_BYTES = 4 * 2**20
_SCORED_SCHEMA = (
    "doc_id long, n_tokens long, score double,"
    " n_frequent long, frequent_gain double, other_tokens array<long>"
)


@dataclass(frozen=True)
class LanguageModelSettings:
    """Settings for the n-gram order, smoothing and Bloom filter.

    The estimate from a context seen c times has the interpolation weight
    ``context_weight * c / (c + context_half_count)``, and the next shorter context gets the rest.
    One shard is created per ``shard_text_bytes`` of training text, which bounds task memory.
    """

    order: int = 2
    context_weight: float = 0.5
    context_half_count: float = 100.0
    shard_text_bytes: int = 4 * 2**20
    filter: BloomFilterSettings = BloomFilterSettings()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: filter ``shards`` (shard, bits) and exact ``vocabulary`` (token, count)."""

    settings: LanguageModelSettings
    shards: DataFrame
    vocabulary: DataFrame
    n_shards: int
    filter_bytes: int
    train_tokens: int
    distinct_tokens: int

    @property
    def smoothed_total(self) -> float:
        """The sum of all token counts and pseudo-counts."""
        return self.train_tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)


def train_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Count the n-grams in all documents and materialize the model in the shared work directory."""
    ship_package(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = text_bytes // settings.shard_text_bytes + 1
    counts = texts.mapInArrow(
        partial(_count_ngrams, settings.order, n_shards),
        "shard long, keys binary, counts binary, large_counts binary",
    )
    empty_shards = docs.sparkSession.range(n_shards).select("id", *[lit(b"")] * 3)
    # Shards are equally sized, so round-robin assignment balances better than hash partitioning.
    n_tasks = min(n_shards, 4 * get_shuffle_partitions(docs.sparkSession))
    partitioned = counts.union(empty_shards).repartitionById(
        n_tasks, col("shard").cast("int")
    )
    shards = materialize(
        partitioned.sortWithinPartitions("shard").mapInArrow(
            partial(_build_shards, settings.filter),
            "shard long, bits binary, tokens array<long>, counts array<long>,"
            " n_bytes long, n_tokens long, n_distinct long",
        )
    )
    totals = shards.agg(
        F.sum("n_bytes"), F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    vocabulary = shards.select(inline(arrays_zip("tokens", "counts"))).toDF(
        "token", "count"
    )
    return LanguageModel(
        settings, shards.select("shard", "bits"), vocabulary, n_shards, *totals
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = BROADCAST_BYTES,
    frequent_tokens: int = FREQUENT_TOKENS,
) -> DataFrame:
    """Return one row per document: doc_id, n_tokens, n_known, base_score, score and perplexity.

    ``n_known`` counts the tokens seen in training. ``score`` is the text's log10 probability under
    the model, and ``base_score`` is the same under the exact unigram model. ``broadcast_bytes`` and
    ``frequent_tokens`` do not affect the results.
    """
    sc = docs.sparkSession.sparkContext
    frequent_bc = sc.broadcast(_get_frequent_tokens(model.vocabulary, frequent_tokens))
    scorer = _Scorer(model.settings, model.smoothed_total, frequent_bc)
    texts = docs.select(document_id(), text_or_empty().alias("text"))
    score_fn = (
        _score_by_broadcast
        if model.filter_bytes <= broadcast_bytes
        else _score_by_shuffle
    )
    scored = score_fn(texts, model, scorer).withColumn(
        "row", monotonically_increasing_id()
    )
    scored = materialize(scored)

    gain = log10(col("count") / _PSEUDO_COUNT + 1)
    rare_token_stats = (
        scored.select("row", explode("other_tokens").alias("token"))
        .join(model.vocabulary.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(count("*").alias("n_other"), F.sum(gain).alias("other_gain"))
    )
    all_unknown_score = col("n_tokens") * log10(
        lit(_PSEUDO_COUNT / model.smoothed_total)
    )
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_other")).alias("n_known"),
        (all_unknown_score + col("frequent_gain") + zeroifnull("other_gain")).alias(
            "base_score"
        ),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal elements, and the run boundaries."""
    starts = find_run_starts(values)
    return values[starts], np.append(starts, len(values))


def _count_ngrams(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_counts(counter: KeyCounter) -> pa.RecordBatch:
        keys, counts = counter.totals()
        shards, bounds = _find_runs(get_shard_ids(keys, n_shards))
        large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
        packed_columns = {
            "keys": to_binary(keys, bounds),
            "counts": to_binary(
                np.minimum(counts, _LARGE_COUNT).astype(np.uint8), bounds
            ),
            "large_counts": to_binary(
                counts[large_indices], np.searchsorted(large_indices, bounds)
            ),
        }
        return pa.record_batch({"shard": shards, **packed_columns})

    counter = KeyCounter()
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        counter.add(
            *np.unique(
                extract_ngrams(batch["text"], order).occurrences(), return_counts=True
            )
        )
        if len(counter) >= _ENTRIES_PER_FLUSH:
            yield pack_counts(counter)
            counter = KeyCounter()
    yield pack_counts(counter)


def _unpack_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (shard, keys, counts) from ``_count_ngrams`` output, decoding many rows at a time."""
    for batch in split_batches(batches, "keys"):
        shards, bounds = _find_runs(batch["shard"].to_numpy())
        for shard, (start, stop) in zip(shards.tolist(), pairwise(bounds)):
            rows = batch[start:stop]
            counts = from_binary(rows["counts"], np.uint8)[0].astype(np.int64)
            counts[counts == _LARGE_COUNT] = from_binary(
                rows["large_counts"], np.int64
            )[0]
            yield shard, from_binary(rows["keys"], np.uint64)[0], counts


def _build_shards(
    settings: BloomFilterSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, partial_counts in groupby(_unpack_counts(batches), itemgetter(0)):
        counter = KeyCounter()
        for _, keys, counts in partial_counts:
            counter.add(keys, counts)
        keys, counts = counter.totals()
        bits = build_shard(keys, counts, settings)
        tokens = keys[is_unigram(keys)].view(np.int64)
        counts = counts[is_unigram(keys)]
        row = {"shard": shard, "bits": bits, "tokens": tokens, "counts": counts}
        row |= {
            "n_bytes": len(bits),
            "n_tokens": counts.sum(),
            "n_distinct": len(tokens),
        }
        yield pa.RecordBatch.from_pylist([row])


def _get_frequent_tokens(
    vocabulary: DataFrame, max_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent tokens and their counts, sorted by token.

    The count threshold is the lowest power of two that selects at most ``max_tokens`` tokens.
    """
    histogram = (
        vocabulary.groupBy(F.length(F.bin("count")).alias("digits")).count().collect()
    )
    min_digits, running_total = 65, 0
    for digits, n_tokens in sorted(histogram, reverse=True):
        if (running_total := running_total + n_tokens) <= max_tokens:
            min_digits = digits
    table = vocabulary.filter(F.length(F.bin("count")) >= min_digits).toArrow()
    tokens = table["token"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(tokens)
    return tokens[sort_indices], table["count"].to_numpy()[sort_indices]


@dataclass(frozen=True)
class _Scorer:
    """Task-side state for computing ``_SCORED_SCHEMA`` rows from n-gram frequency levels."""

    settings: LanguageModelSettings
    smoothed_total: float
    frequent: Broadcast

    def score(
        self,
        doc_ids: pa.Array,
        ngrams: Ngrams,
        lookup_levels: Callable[[np.ndarray], np.ndarray],
    ) -> pa.RecordBatch:
        """Score a batch of texts, calling ``lookup_levels`` once with the sorted distinct keys."""
        distinct_keys, inverse = np.unique(ngrams.occurrences(), return_inverse=True)
        probabilities = self._probabilities(
            ngrams, lookup_levels(distinct_keys)[inverse]
        )
        token_positions = ngrams.whole(1)
        exact_counts = self._exact_counts(distinct_keys)[
            inverse[: len(token_positions)]
        ]

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                values, find_run_starts(ngrams.owners[token_positions])
            )

        other_bounds = np.append(0, np.cumsum(sum_by_text(np.int64(exact_counts == 0))))
        other_tokens = ngrams.keys[0][token_positions[exact_counts == 0]].view(np.int64)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": sum_by_text(np.ones_like(exact_counts)),
                "score": sum_by_text(np.log10(probabilities[token_positions])),
                "n_frequent": sum_by_text(np.int64(exact_counts > 0)),
                "frequent_gain": sum_by_text(
                    np.log10(exact_counts / _PSEUDO_COUNT + 1)
                ),
                "other_tokens": pa.ListArray.from_arrays(other_bounds, other_tokens),
            }
        )

    def _probabilities(self, ngrams: Ngrams, raw_levels: np.ndarray) -> np.ndarray:
        """Return the probability at each position, interpolated from shortest to longest context.

        An n-gram cannot be more frequent than its prefix or suffix (n-1)-gram. Capping its level at
        theirs removes many false positives and keeps every estimate at most 1.
        """
        settings = self.settings
        typical_counts = self.settings.filter.typical_counts
        positions = ngrams.whole(1)
        # The last token is an end token, which has the same level as the start tokens.
        levels = np.full(len(ngrams.owners), raw_levels[len(positions) - 1])
        levels[positions] = raw_levels[: len(positions)]
        probabilities = np.minimum(
            (typical_counts[levels] + _PSEUDO_COUNT) / self.smoothed_total, 1
        )
        for length in range(2, settings.order + 1):
            raw_levels = raw_levels[len(positions) :]
            positions = ngrams.whole(length)
            max_levels = np.minimum(levels[positions - 1], levels[positions])
            ctx_counts = typical_counts[levels[positions - 1]]
            levels = np.zeros_like(levels)
            levels[positions] = np.minimum(raw_levels[: len(positions)], max_levels)
            weights = (
                settings.context_weight
                * ctx_counts
                / (ctx_counts + settings.context_half_count)
            )
            estimates = typical_counts[levels[positions]] / np.maximum(ctx_counts, 1)
            probabilities[positions] += weights * (estimates - probabilities[positions])
        return probabilities

    def _exact_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the exact count for each frequent token, and 0 for any other key."""
        tokens, counts = self.frequent.value
        if not len(tokens):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(np.searchsorted(tokens, keys), len(tokens) - 1)
        return np.where(tokens[indices] == keys, counts[indices], 0)


def _score_by_broadcast(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    shard_sizes = sorted(model.shards.select("shard", F.length("bits")).collect())
    bounds = np.cumsum([0, *(size for _, size in shard_sizes)])
    buffer = np.empty(model.filter_bytes, np.uint8)
    for shard, bits in model.shards.toLocalIterator():
        buffer[bounds[shard] : bounds[shard + 1]] = np.frombuffer(bits, np.uint8)
    count_filter = CountFilter(buffer, bounds, model.settings.filter)
    filter_bc = texts.sparkSession.sparkContext.broadcast(count_filter)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            ngrams = extract_ngrams(batch["text"], scorer.settings.order)
            yield scorer.score(batch["doc_id"], ngrams, filter_bc.value.levels)

    return texts.mapInArrow(score_batches, _SCORED_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    """Score texts by shuffling their n-gram keys to the sections of a partitioned filter.

    Texts are encoded and materialized in numbered bundles. Each bundle sends one lookup request to
    every section that covers any of its keys.
    """
    order = model.settings.order
    n_shards = model.n_shards
    min_sections = model.filter_bytes // _SECTION_BYTES + 1
    n_sections = min(
        n_shards, max(min_sections, get_shuffle_partitions(texts.sparkSession))
    )

    def encode_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            encoded = ([field.tobytes()] for field in CodedTexts.of(batch["text"]))
            yield pa.record_batch(
                [doc_ids, *encoded], names=["doc_ids", *CodedTexts._fields]
            )

    def build_lookup_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bundle_id, *encoded in _rows(batches):
            keys, _ = _find_runs(
                np.sort(CodedTexts.from_bytes(*encoded).ngrams(order).occurrences())
            )
            sections, bounds = _find_runs(
                get_shard_ids(keys, n_shards) * n_sections // n_shards
            )
            columns = [
                sections,
                np.full(len(sections), bundle_id),
                to_binary(keys, bounds),
            ]
            yield pa.record_batch(columns, names=["section", "bundle", "content"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, section_levels, *encoded in zip(*batch.columns):
                levels, _ = from_binary(section_levels.values, np.uint8)
                ngrams = CodedTexts.from_bytes(
                    *(field.as_py() for field in encoded)
                ).ngrams(order)
                yield scorer.score(doc_ids.values, ngrams, lambda _: levels)

    bundles = texts.mapInArrow(
        encode_bundles,
        "doc_ids array<long>, n_words binary, hashes binary, codes binary",
    )
    bundles = materialize(bundles.withColumn("bundle", monotonically_increasing_id()))
    section_expr = f"shard * {n_sections} div {n_shards} AS section"
    lookup_results = (
        bundles.select("bundle", *CodedTexts._fields)
        .mapInArrow(build_lookup_requests, "section long, bundle long, content binary")
        .unionByName(
            model.shards.selectExpr(section_expr, "shard", "bits AS content"), True
        )
        .repartitionById(n_sections, col("section").cast("int"))
        .sortWithinPartitions(asc_nulls_first("bundle"), "shard")
        .mapInArrow(
            partial(_process_lookup_requests, model.settings.filter, n_shards),
            "bundle long, section long, levels binary",
        )
        .groupBy("bundle")
        .agg(
            sort_array(collect_list(struct("section", "levels")))["levels"].alias(
                "levels"
            )
        )
    )
    joined = bundles.join(lookup_results.hint("shuffle_hash"), "bundle")
    return joined.select("doc_ids", "levels", *CodedTexts._fields).mapInArrow(
        score_batches, _SCORED_SCHEMA
    )


def _process_lookup_requests(
    settings: BloomFilterSettings, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one filter section and look up the frequency levels of the requested keys.

    The section's shards must arrive first, sorted and with a null bundle, followed by the requests.
    Frequent keys need the most probes and appear in every bundle, so requests are batched and their
    keys deduplicated.
    """
    bits = []
    sizes = np.zeros(n_shards + 1, np.int64)
    section = None
    for batch in split_batches(batches, "content", _LOOKUP_REQUEST_BYTES):
        n_shard_rows = batch["bundle"].null_count
        for shard, content in _rows(
            [batch[:n_shard_rows].select(["shard", "content"])]
        ):
            bits.append(content)
            sizes[shard + 1] = len(content)
        if not len(requests := batch[n_shard_rows:]):
            continue
        if section is None:
            section = CountFilter(
                np.frombuffer(b"".join(bits), np.uint8), sizes.cumsum(), settings
            )
        keys, bounds = from_binary(requests["content"], np.uint64)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        levels = to_binary(section.levels(distinct_keys)[inverse], bounds)
        yield requests.select(["bundle", "section"]).append_column("levels", levels)

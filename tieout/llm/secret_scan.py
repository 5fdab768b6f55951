"""Detect credentials in documents, using a random forest to filter out false positives.

A high-recall regex extracts candidates: long tokens, assigned values, passwords in URLs and private
keys. A value assigned to a name such as ``password`` is a candidate regardless of length. Most
candidates are benign: long words, identifiers, checksums, placeholders. A forest trained on
labelled findings scores each one on its length, character transitions, dictionary coverage,
document path and surrounding words.

The scan is a single column expression, so it needs no Python on the executors and no shuffle. Rows
are processed independently. A null text has no findings and stays null, and a null path is treated
as empty.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tieout.llm.corpus import nested_literal, once, text_or_empty
from tieout.llm.forest import Forest, train_forest
from tieout.sources.scratch import materialize

THRESHOLD = 0.5
REPLACEMENT = "[SECRET]"
DICTIONARY_WORDS = 20_000
CONTEXT_CHARS = 40

# Keywords that indicate a credential, and keywords that indicate a benign random-looking value.
_SECRET_WORDS = "secret|token|passw|pwd|key|auth|credential|bearer"
_BENIGN_WORDS = r"commit|sha\d*|md5|hash|checksum|digest|uuid|etag|revision|version|id"

_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]++-----END [A-Z ]{0,31}-----"
)
_URL_PASSWORD = r"""(?<=:)[^\s:/@"']{6,}+(?=@)"""
_AFTER_ASSIGNMENT = r"""(?<=[=:] ?["']?)(?![/=])"""
# Values and tokens must stop where a private key begins, or they would consume its first word.
_VALUE_CHAR, _TOKEN_CHAR, _PART_CHAR = (
    f"(?:(?!{_PRIVATE_KEY}){char_class})"
    for char_class in (r"""[\x21-\x7e&&[^"',;()\[\]]]""", r"[\w+/-]", r"[\w-]")
)
_ASSIGNED_VALUE = rf"{_AFTER_ASSIGNMENT}{_VALUE_CHAR}{{8,}}+"
_SHORT_VALUE = rf"{_AFTER_ASSIGNMENT}(?<=(?i:{_SECRET_WORDS})\w{{0,{CONTEXT_CHARS}}}\W{{1,5}}){_VALUE_CHAR}++"
_LONG_TOKEN = rf"""(?<![_+/-]){_TOKEN_CHAR}{{16,}}+(?:\.{_PART_CHAR}{{8,}}+){{0,2}}+(?:==?(?![\w"']))?"""
# Two cheap lookarounds reject nearly every position in prose before the costly alternatives run.
_CANDIDATE = (
    rf"{_PRIVATE_KEY}|(?<!\p{{Alnum}})"
    rf"(?:(?=\S{{7}})(?:{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})|{_SHORT_VALUE})"
)
_SHORTEST_WORD, _LONGEST_WORD = 4, 12
_CHARACTER_RUN = r"[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++"
# Path substrings associated with real credentials, and those associated with false positives.
_SECRET_PATHS = "env|conf|secret|credential|settings|deploy"
_BENIGN_PATHS = "test|example|sample|doc|readme|lock|changelog"
# Common placeholders for credentials.
_PLACEHOLDERS = r"example|your|changeme|placeholder|dummy|xxxx|\*{4}|^[<{]|^\$[{A-Z]"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    dictionary: Sequence[str]
    forest: Forest


def build_corpus_dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Return the corpus's most frequent lowercase ASCII words, breaking ties alphabetically."""
    word_pattern = rf"(?<!\S)[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![^\s.,])"
    words = docs.select(
        explode(regexp_extract_all(text_or_empty(), lit(word_pattern), 0)).alias("word")
    )
    most_frequent = (
        words.groupBy("word").count().orderBy(desc("count"), "word").limit(size)
    )
    return [row.word for row in most_frequent.collect()]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    n_trees: int = 25,
    depth: int = 9,
    seed: int = 0,
) -> SecretModel:
    """Train on findings with the columns path, before, value, after and is_secret.

    ``before`` and ``after`` hold the text around the value. Findings without a value or a label are
    ignored. Raises ``ValueError`` if none remain.
    """
    valid_findings = findings.filter("value != '' AND is_secret IS NOT NULL")
    path, before, after = (
        coalesce(name, lit("")) for name in ("path", "before", "after")
    )
    features = _extract_features(path, before, col("value"), after, dictionary)
    examples = materialize(
        valid_findings.select(
            features.alias("features"), col("is_secret").alias("label")
        )
    )
    if examples.isEmpty():
        raise ValueError("there is no labelled finding to learn from")
    return SecretModel(dictionary, train_forest(examples, n_trees, depth, seed))


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None
) -> DataFrame:
    """Add a ``findings`` column with each candidate's zero-based start offset, length and score.

    ``path`` names the column that holds the document's source path. Offsets are in code points.
    """
    return docs.withColumn("findings", once(_scan(model, path), _build_findings))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = THRESHOLD,
    replacement: str = REPLACEMENT,
    with_findings: bool = False,
) -> DataFrame:
    """Replace the candidates that score at least ``threshold`` in each document's text.

    ``with_findings`` adds the same column as ``scan_secrets``, with offsets into the original text.
    """

    def render_part(part: Column) -> Column:
        value = when(part["score"] >= threshold, replacement).otherwise(part["value"])
        return concat_ws("", part["gap"], value)

    def redact_text(parts: Column) -> Column:
        return when(
            col("text").isNotNull(), array_join(transform(parts, render_part), "")
        )

    def redact_with_findings(parts: Column) -> Column:
        return struct(
            redact_text(parts).alias("text"), _build_findings(parts).alias("findings")
        )

    if not with_findings:
        return docs.withColumn("text", once(_scan(model, path), redact_text))
    # Use a generator (inline) so that Spark scans each text only once for both columns.
    scan_result = inline(transform(array(_scan(model, path)), redact_with_findings))
    row = struct("*").alias("row")
    scanned = docs.drop("findings").select(row, scan_result.alias("new", "found"))
    updated_row = (
        col("row").withField("text", col("new")).withField("findings", col("found"))
    )
    return scanned.select(updated_row.alias("row")).select("row.*")


def _scan(model: SecretModel, path: str | None) -> Column:
    """Split the text into (gap, value, score) parts.

    Each part holds a candidate and the text before it. A final part holds the trailing text.
    """
    path_col = coalesce(col(path).cast("string"), lit("")) if path else lit("")

    def build_parts(values: Column, gaps: Column) -> Column:
        def build_part(gap: Column, index: Column) -> Column:
            value = get(values, index)
            before = concat_ws("", get(values, index - 1), gap)
            features = _extract_features(
                path_col, before, value, get(gaps, index + 1), model.dictionary
            )
            score = when(value.isNotNull(), model.forest.probability(features))
            return struct(gap.alias("gap"), value.alias("value"), score.alias("score"))

        return transform(gaps, build_part)

    def split_on_candidates(values: Column) -> Column:
        whole_text = when(F.size(values) == 0, array(text_or_empty()))
        gaps = whole_text.otherwise(split(text_or_empty(), _CANDIDATE))
        return once(gaps, lambda evaluated_gaps: build_parts(values, evaluated_gaps))

    return once(
        regexp_extract_all(text_or_empty(), lit(_CANDIDATE), 0), split_on_candidates
    )


def _build_findings(parts: Column) -> Column:
    def build_finding(part: Column, end: Column) -> Column:
        length = F.length(part["value"])
        score = part["score"].alias("score")
        return struct((end - length).alias("start"), length.alias("length"), score)

    candidates = F.filter(parts, lambda part: part["value"].isNotNull())
    lengths = transform(
        candidates, lambda part: F.length(part["gap"]) + F.length(part["value"])
    )
    return zip_with(candidates, _prefix_sums(lengths), build_finding)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride on each pass (Hillis-Steele scan).

    Appending one sum at a time would copy the whole array for every element.
    """

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return aggregate(
        sequence(lit(0), F.length(F.bin(F.size(numbers))) - 1), numbers, add_shifted
    )


def _extract_features(
    path: Column,
    before: Column,
    value: Column,
    after: Column,
    dictionary: Sequence[str],
) -> Column:
    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / F.length(value)

    before = right(before, lit(CONTEXT_CHARS))
    after = left(after, lit(CONTEXT_CHARS))
    features = (
        F.length(value),
        # Character transitions: class changes, letter/digit changes, consonant pairs and repeats.
        match_ratio(_CHARACTER_RUN),
        match_ratio(r"[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_ratio(r"(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^a-zA-Z0-9]"),
        _count_dictionary_letters(value, dictionary) / F.length(value),
        value.rlike(f"(?i){_PLACEHOLDERS}"),
        path.rlike(f"(?i){_SECRET_PATHS}"),
        path.rlike(f"(?i){_BENIGN_PATHS}"),
        # Context features: the name the value is assigned to, and other nearby keywords.
        before.rlike(rf"(?i)(?:{_SECRET_WORDS})\w*\W{{1,5}}$|//[^\s/]+:$"),
        before.rlike(rf"(?i)(?<![a-z])(?:{_BENIGN_WORDS})\W{{1,5}}$"),
        before.rlike(r"""[=:] ?["']?$"""),
        concat_ws(" ", before, after).rlike(f"(?i){_SECRET_WORDS}"),
    )
    return array(*(feature.cast("double") for feature in features))


def _count_dictionary_letters(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the letters in ``value`` that are covered by a dictionary word, ignoring case.

    The dictionary is embedded as a literal hash table, with words bucketed by CRC-32.
    """
    buckets: list[list[str]] = [[] for _ in range(len(dictionary) // 2 + 1)]
    for entry in dictionary:
        buckets[zlib.crc32(entry.encode()) % len(buckets)].append(entry)
    hash_table = nested_literal(buckets, "array<array<string>>")

    def count_covered_letters(run: Column) -> Column:
        def update_coverage(acc: Column, start: Column) -> Column:
            def is_word(length: Column) -> Column:
                word = substring(run, start + 1, length)
                return array_contains(hash_table[crc32(word) % len(buckets)], word)

            def merge_interval(end: Column) -> Column:
                newly_covered = greatest(end - greatest(start, acc["reach"]), lit(0))
                max_end = greatest(end, acc["reach"])
                return struct(
                    (acc["n"] + newly_covered).alias("n"), max_end.alias("reach")
                )

            max_length = least(F.length(run) - start, lit(_LONGEST_WORD))
            match_lengths = F.filter(sequence(lit(_SHORTEST_WORD), max_length), is_word)
            return once(start + array_max(match_lengths), merge_interval)

        starts = sequence(lit(0), F.length(run) - _SHORTEST_WORD)
        initial_state = struct(lit(0).alias("n"), lit(0).alias("reach"))
        return aggregate(starts, initial_state, update_coverage)["n"]

    # Cap each run at 64 letters to keep the cost linear in the length of the value.
    letter_runs = regexp_extract_all(
        lower(value), lit(f"[a-z]{{{_SHORTEST_WORD},64}}"), 0
    )
    return aggregate(
        letter_runs, lit(0), lambda total, run: total + count_covered_letters(run)
    )

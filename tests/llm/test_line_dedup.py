from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tieout.llm.line_dedup import remove_repeated_blocks
from tieout.llm.patience import align, align_with_moves
from tieout.llm.queries import deduplicated_lines, read_documents

A, B, C, D, E = (generate_random_text(Random(seed), 20) for seed in range(5))
SHORT_LINES = ["first short line of three", "second of them", "and then the third"]


def join_lines(*lines):
    return "\n".join(lines)


def lcs_length(left, right):
    lengths = [0] * (len(right) + 1)
    for item in left:
        prev, lengths = lengths, [0]
        for j, candidate in enumerate(right):
            lengths.append(max(prev[j] + (item == candidate), prev[j + 1], lengths[-1]))
    return lengths[-1]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_alignment_is_valid_and_matches_lcs_length_for_unique_items(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))
    assert len(align(left, left)) == len(left)
    left, right = list(dict.fromkeys(left)), list(dict.fromkeys(right))
    assert len(align(left, right)) == lcs_length(left, right)


def test_alignment_prefers_unique_lines_over_duplicates():
    assert align("}}}a", "a}}}") == [(3, 0)]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_align_with_moves_extends_alignment_to_all_shared_unique_items(left, right):
    matches = align_with_moves(left, right)
    assert set(align(left, right)) <= set(matches)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[1] < b[1] for a, b in zip(matches, matches[1:]))
    unique = {item for item in right if left.count(item) == right.count(item) == 1}
    assert unique <= {right[j] for _, j in matches}


def test_removes_reordered_duplicate_blocks(spark):
    passages = [f"passage {n:050}" for n in range(5_000)]
    cases = [
        (1, join_lines(A, B, C, "}", D, "}", *SHORT_LINES), None),
        (2, join_lines("}", D, "}", "own", A, B, C), "own"),
        (3, join_lines(*reversed(SHORT_LINES)), None),
        (4, join_lines(*passages), None),
        (5, join_lines("first", *reversed(passages)), "first"),
    ]
    cleaned = remove_repeated_blocks(documents(spark, [case[:2] for case in cases]))
    expected = [(doc_id, remaining or text) for doc_id, text, remaining in cases]
    assert_same_rows(cleaned.select("doc_id", "text"), expected)


def test_removes_duplicate_blocks_from_later_documents(spark):
    cases = [
        (1, join_lines(A, B, C, "}", D, *SHORT_LINES), None, []),
        (2, join_lines("own", A, "", f" {B}\r", "too"), "own\ntoo", [(1, 3, 1)]),
        (3, join_lines(A, B, C, "}", D, *SHORT_LINES), "", [(0, 1, 2), (0, 7, 1)]),
        (4, join_lines("}", E, SHORT_LINES[0], E), None, []),
        (5, join_lines(SHORT_LINES[0], "between", *SHORT_LINES[1:]), None, []),
        (6, join_lines("new", *SHORT_LINES), "new", [(1, 3, 1)]),
        (7, join_lines(D, "repeated row"), "repeated row", [(0, 0, 1), (0, 0, 3)]),
        (7, join_lines(D, "repeated row"), "repeated row", [(0, 0, 1), (0, 0, 3)]),
        (7, "another text under that id", None, []),
        (None, A, None, []),
        *((doc_id, text, None, []) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, text if remaining is None else remaining, *CONFLICTING_COLUMNS, blocks)
        for doc_id, text, remaining, blocks in cases
    ]
    assert_same_rows(remove_repeated_blocks(docs).collect(), expected)


@pytest.mark.parametrize("rare_copies", [2, 1000])
def test_keeps_first_occurrence_of_frequent_blocks_and_long_documents(
    spark, rare_copies
):
    long_text = join_lines(*(f"line {n}" for n in range(20_000)))
    rows = [(n, join_lines(f"own {n}", A, B)) for n in range(300)]
    rows += [(500, long_text), (501, long_text)]
    cleaned = remove_repeated_blocks(documents(spark, rows), rare_copies=rare_copies)
    expected = [
        rows[0],
        *((n, f"own {n}") for n in range(1, 300)),
        rows[300],
        (501, ""),
    ]
    assert_same_rows(cleaned.select("doc_id", "text"), expected)


@pytest.mark.parametrize("n_copies", [2, 300])
def test_removes_block_whose_short_lines_first_appear_noncontiguously(spark, n_copies):
    block = ["opening-of-the notice", "middle-of-the notice", "closing-of-the notice"]
    rows, expected = [], []
    for n in range(n_copies):
        interleaved = (2 * n, f"\nbetween {n}\n".join(block))
        contiguous = (2 * n + 1, join_lines(f"own {n}", *block))
        rows += [interleaved, contiguous]
        expected += [interleaved, (contiguous[0], f"own {n}") if n else contiguous]
    cleaned = remove_repeated_blocks(documents(spark, rows))
    assert_same_rows(cleaned.select("doc_id", "text"), expected)


def test_block_removal_matches_brute_force(spark):
    rng, seen, rows, expected = Random(0), set(), [], []
    choices = ["x" * size for size in (1, 2, 9, 15, 24, 25, 26, 49, 50)]
    for doc_id in range(200):
        lines = [f"own {doc_id}", *rng.choices(choices, k=rng.randint(1, 15))]
        blocks = {
            (i, j): tuple(lines[i:j]) for i, j in combinations(range(len(lines) + 1), 2)
        }
        removed = {
            n for span, block in blocks.items() if block in seen for n in range(*span)
        }
        seen |= {block for block in blocks.values() if sum(map(len, block)) >= 50}
        rows.append((doc_id, join_lines(*lines)))
        expected.append(
            (
                doc_id,
                join_lines(*(line for n, line in enumerate(lines) if n not in removed)),
            )
        )
    cleaned = remove_repeated_blocks(documents(spark, rows))
    assert_same_rows(cleaned.select("doc_id", "text"), expected)


def test_removes_fully_duplicated_text_regardless_of_length(spark):
    cases = [
        (1, "Thanks.\nBye.\nAna", None, []),
        (2, "Thanks.\nBye.", None, []),
        (3, "Bye.\nThanks.", None, []),
        (4, " Thanks.\n\nBye.", "", [(0, 2, 2)]),
        (5, "Thanks.\nBye.\nLuis", None, []),
        *[(6, "Bye.", None, [])] * 2,
        *[(7, "Bye.", "", [(0, 0, 6)])] * 2,
    ]
    cleaned = remove_repeated_blocks(documents(spark, [case[:2] for case in cases]))
    expected = [
        (n, text if remaining is None else remaining, blocks)
        for n, text, remaining, blocks in cases
    ]
    assert_same_rows(cleaned.collect(), expected)


def test_removes_short_line_with_enough_words_and_high_document_frequency(spark):
    frequent_line = "All rights reserved."
    rare_line = "See you soon."
    bodies = [
        join_lines("} else {", f"own {n}", "Kind regards", f"name {n}")
        for n in range(10)
    ]
    rows = [(n, join_lines(text, frequent_line)) for n, text in enumerate(bodies)]
    rare_rows = [
        (n, join_lines(rare_line, f"own {n}", rare_line)) for n in range(10, 19)
    ] * 2
    cleaned = remove_repeated_blocks(documents(spark, rows + rare_rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(cleaned, [rows[0], *enumerate(bodies[1:], 1), *rare_rows])


def test_deduplicates_concatenated_document_before_or_after_its_parts(spark):
    early, late = (
        [f"{name} passage {n:050}" for n in range(5_000)] for name in ("early", "late")
    )
    rows = [
        (0, join_lines(*early)),
        *enumerate(early + late, 1),
        (20_000, join_lines(*late, "own")),
    ]
    cleaned = remove_repeated_blocks(documents(spark, rows)).select("doc_id", "text")
    expected = [rows[0], *enumerate([""] * len(early) + late, 1), (20_000, "own")]
    assert_same_rows(cleaned, expected)


def test_empty_input(spark):
    assert remove_repeated_blocks(documents(spark, [])).isEmpty()


def test_query_removes_duplicate_passages_and_preserves_first_occurrences(
    spark, small_data
):
    cleaned = dict(
        collect_sorted_rows(
            deduplicated_lines(spark, small_data).select("doc_id", "text")
        )
    )
    seen, n_passages, n_missed = set(), 0, 0
    for doc_id, text in collect_sorted_rows(
        read_documents(spark, small_data).select("doc_id", "text")
    ):
        lines, remaining = set(text.split("\n")), set(cleaned[doc_id].split("\n"))
        assert lines - remaining <= seen
        passages = {line for line in lines & seen if len(line.split()) > 50}
        n_passages = n_passages + len(passages)
        n_missed = n_missed + len(passages & remaining)
        seen |= lines
    assert n_passages > 100 and n_missed == 0

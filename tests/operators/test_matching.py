"""Test matching and chain resolution against brute-force results."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.by_hand import edit_distance, greedy_match_pairs
from tests.made_up import make_df
from tests.support import assert_same_rows
from tieout.operators.chains import resolve_terminal_nodes
from tieout.operators.matching import match_nearest, pair_by_row_number
from tieout.operators.sides import union_sides
from tieout.operators.similar_text import find_similar_texts
from tieout.sizing import ROWS_PER_TASK

# The (left, right) positions to sample from in each scenario.
POSITION_DISTRIBUTIONS = {
    "scattered": (range(-40, 40), range(-40, 40)),
    "copies": ([5], [4, 6]),
    "interleaved": (range(0, 12, 2), range(1, 12, 2)),
}


@pytest.mark.parametrize("crowd", POSITION_DISTRIBUTIONS)
@pytest.mark.parametrize("budget", [1000, 12], ids=["fits a task", "exceeds a task"])
def test_match_nearest_agrees_with_greedy_reference(spark, settings, crowd, budget):
    settings({ROWS_PER_TASK: budget})
    rng = random.Random(1)
    left, right = (
        list(enumerate(rng.choices(positions, k=20)))
        for positions in POSITION_DISTRIBUTIONS[crowd]
    )
    candidates = [(a, b, x - y) for a, x in left for b, y in right if abs(x - y) <= 2]
    dfs = (
        make_df(spark, "id bigint, position bigint", *rows) for rows in (left, right)
    )
    unioned_df = union_sides(*dfs).withColumn("k", lit(1))
    assert_same_rows(
        match_nearest(unioned_df, ["k"], 2), greedy_match_pairs(candidates)
    )


def test_pair_by_row_number_leaves_trailing_rows_unmatched(spark, both_paths):
    left, right = ([(None, n) for n in range(count)] for count in (8, 7))
    unioned_df = union_sides(
        *(make_df(spark, "k int, id int", *rows) for rows in (left, right))
    )
    paired_df = pair_by_row_number(unioned_df, ["k"], ["id"], "id").select(
        "left_id", "right_id"
    )
    assert_same_rows(paired_df, [*((n, n) for n in range(7)), (7, None)])


@pytest.mark.parametrize("edits", [1, 2])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(spark, edits):
    rng = random.Random(edits)

    def generate_texts():
        block_sizes = {"small": 5, "large": 150}
        blocks = Counter(block_sizes).elements()
        return {(b, "".join(rng.choices("añ𝔸", k=rng.randint(0, 14)))) for b in blocks}

    left, right = generate_texts() | {
        ("large", "x" * 1500 + "ab")
    }, generate_texts() | {("large", "x" * 1500 + "b")}
    right |= {
        (block, text[:3] + text[4:] + "z") for block, text in left if len(text) < 20
    }
    distances = (
        (a, x, y, edit_distance(x, y)) for a, x in left for b, y in right if a == b
    )
    dfs = (make_df(spark, "block string, name string", *rows) for rows in (left, right))
    matches_df = find_similar_texts(*dfs, ["block"], "name", edits)
    assert_same_rows(matches_df, [row for row in distances if row[-1] <= edits])


def test_resolve_terminal_nodes_follows_chains_and_returns_null_for_cycles(spark):
    chain = [("chain", n, n + 1) for n in range(37)]
    cycles = [
        ("self", 1, 1),
        ("loop", 0, 1),
        ("loop", 1, 2),
        ("loop", 2, 3),
        ("loop", 3, 1),
    ]
    edges_df = make_df(spark, "scope string, node int, successor int", *chain, *cycles)
    expected = [("chain", n, 37, 37 - n) for n in range(37)]
    expected += [(scope, node, None, None) for scope, node, _ in cycles]
    assert_same_rows(
        resolve_terminal_nodes(edges_df, ["scope"], "node", "successor"), expected
    )

"""Test that joins match a nested-loop reference regardless of how hot keys are split."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from tests.made_up import make_df
from tests.support import assert_same_rows
from tieout.operators.joins import lookup_join, prefilter_by_keys, pair_rows
from tieout.operators.sides import filter_unmatched, union_sides
from tieout.operators.skew import detect_hot_keys
from tieout.sizing import ROWS_PER_TASK, SMALL_INPUT_BYTES

# Hot keys: "many" on the left, "much" on the right, "both" on both; "mine" and "yours" exist on one side only.
LEFT_KEY_COUNTS = {
    "many": 40,
    "much": 2,
    "both": 9,
    "mine": 20,
    None: 20,
    "one": 1,
    "left": 1,
}
RIGHT_KEY_COUNTS = {
    "many": 2,
    "much": 40,
    "both": 8,
    "yours": 20,
    None: 25,
    "one": 1,
    "right": 1,
}


def make_keyed_rows(counts):
    return [(key, n) for n, key in enumerate(Counter(counts).elements())]


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_pair_rows_matches_nested_loop_join(spark, both_paths, how):
    left = make_keyed_rows(LEFT_KEY_COUNTS)
    right = make_keyed_rows(RIGHT_KEY_COUNTS)
    expected = [
        (*a, *b) for a in left for b in right if a[0] is not None and a[0] == b[0]
    ]
    if how != "inner":
        expected += [
            (*a, None, None)
            for a in left
            if a[0] is None or a[0] not in RIGHT_KEY_COUNTS
        ]
    if how == "full":
        expected += [
            (None, None, *b)
            for b in right
            if b[0] is None or b[0] not in LEFT_KEY_COUNTS
        ]
    dfs = make_df(spark, "k string, a int", *left), make_df(
        spark, "k string, b int", *right
    )
    assert_same_rows(pair_rows(*dfs, ["k"], how), expected)


def test_hot_key_with_a_third_of_rows_is_split_across_partitions(spark, settings):
    no_coalescing = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    settings({ROWS_PER_TASK: 500, SMALL_INPUT_BYTES: 0} | no_coalescing)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    left_df = spark.range(0, 30_000, 1, 24).select(skewed_key)
    right_df = spark.range(30_000).toDF("k")
    joined_df = pair_rows(left_df, right_df, ["k"], "full").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = joined_df.groupBy("task").agg(count_if(col("k") == 0)).collect()
    assert sum(row[1] for row in partition_counts) == 10_000
    assert max(row[1] for row in partition_counts) < 7_000


def test_hot_key_in_small_input_is_split_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    left_df, right_df = (
        spark.range(1_500).selectExpr("0 AS k", f"id AS {name}") for name in "ab"
    )
    joined_df = pair_rows(left_df, right_df, ["k"], "full", row_ids="ab")
    partition_counts = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 1_500**2 > 1.2 * max(partition_counts)


def test_detect_hot_keys_does_not_truncate_results(spark, settings):
    settings({ROWS_PER_TASK: 2})
    assert (
        detect_hot_keys(
            [spark.range(6_000).selectExpr("id % 2000 AS k")], ["k"]
        ).count()
        == 2_000
    )


@pytest.mark.parametrize(("nulls_match", "for_null"), [(False, None), (True, "none")])
def test_lookup_join_is_null_safe_only_when_requested(spark, nulls_match, for_null):
    df = make_df(spark, "k int", (1,), (2,), (None,))
    lookup_df = make_df(spark, "k int, name string", (1, "one"), (None, "none"))
    expected = [(1, "one"), (2, None), (None, for_null)]
    assert_same_rows(
        lookup_join(df, lookup_df, ["k"], nulls_match=nulls_match), expected
    )


def test_lookup_join_matches_equal_keys_with_different_representations(spark):
    df = make_df(spark, "k int, x double", (1, -0.0), (1, math.nan))
    lookup_df = make_df(
        spark, "k bigint, x double, name string", (1, 0.0, "zero"), (1, math.nan, "nan")
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["k", "x"]).select("name"), [("zero",), ("nan",)]
    )


def test_prefilter_applies_only_to_large_table_with_small_key_set(spark, settings):
    settings({SMALL_INPUT_BYTES: 1000})
    keys_df, small_df, large_df = (spark.range(n) for n in (3, 10, 1000))
    assert prefilter_by_keys(large_df, keys_df, ["id"]).count() == 3
    assert prefilter_by_keys(small_df, keys_df, ["id"]) is small_df
    assert prefilter_by_keys(large_df, large_df, ["id"]) is large_df


def test_filter_unmatched_keeps_one_sided_and_null_keys(spark, both_paths):
    left = make_keyed_rows(LEFT_KEY_COUNTS)
    right = make_keyed_rows(RIGHT_KEY_COUNTS)
    unioned_df = union_sides(
        *(make_df(spark, "k string, id int", *rows) for rows in (left, right))
    )
    matched_keys = LEFT_KEY_COUNTS.keys() & RIGHT_KEY_COUNTS.keys() - {None}
    all_rows = [(*row, side) for side, rows in enumerate((left, right)) for row in rows]
    assert_same_rows(
        filter_unmatched(unioned_df, ["k"]),
        [row for row in all_rows if row[0] not in matched_keys],
    )

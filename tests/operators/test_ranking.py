"""Test that ordering within a group is exact, whether it is sorted in one task or range-partitioned."""

import random
import re
import statistics
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, collect_list, desc, lit

from tests.made_up import make_df
from tests.support import assert_same_rows, get_physical_plan
from tieout.operators.ranking import (
    add_consecutive_run_id,
    assign_unique_ids,
    add_running_totals,
    get_top_n_per_group,
    with_median_and_mad,
)
from tieout.sources.scratch import materialize

GROUP_SIZES = {"hot": 61, "even": 30, None: 12, "few": 4, "one": 1}


@pytest.fixture
def groups():
    rng = random.Random(1)
    return {
        key: [(n, Decimal(rng.randint(-15, 15)) / 100) for n in range(size)]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, groups):
    flattened_rows = (
        (key, *member) for key, members in groups.items() for member in members
    )
    return make_df(spark, "k string, id int, v decimal(29,2)", *flattened_rows)


def test_running_totals(rows, groups, both_paths):
    expected = []
    for key, members in groups.items():
        ordered = sorted(members, key=lambda member: member[::-1])
        totals = accumulate(value for _, value in ordered)
        expected += [(key, *ordered[n], n + 1, total) for n, total in enumerate(totals)]
    result_df = add_running_totals(
        rows, ["k"], ["v", "id"], place=lit(1), total=col("v")
    )
    assert_same_rows(result_df, expected)


def test_median_and_median_absolute_deviation(rows, groups, both_paths):
    expected = []
    for key, members in groups.items():
        median = statistics.median(value for _, value in members)
        mad = statistics.median(abs(value - median) for _, value in members)
        expected += [(key, len(members), median, mad)] * len(members)
    result_df = with_median_and_mad(rows, ["k"], "v")
    assert_same_rows(result_df.select("k", "n_values", "median", "spread"), expected)


def test_top_n_applies_limit_before_shuffle(rows):
    top_df = get_top_n_per_group(materialize(rows), ["k"], [desc("id")], 2, "place")
    expected = [
        (key, size - n, n)
        for key, size in GROUP_SIZES.items()
        for n in (1, 2)
        if n <= size
    ]
    assert_same_rows(top_df.drop("v"), expected)
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(top_df))


def test_unique_ids_are_positive_and_compact(rows):
    ids = [row.n for row in assign_unique_ids(rows, ["k", "id"], "n").collect()]
    assert len(set(ids)) == sum(GROUP_SIZES.values())
    assert 0 < min(ids) and max(ids) < 2 * len(ids)


def test_consecutive_runs(spark, both_paths):
    runs = [[-2, -1, 0, 1], [3], [7, 8, 9]]
    positions_df = make_df(
        spark, "k int, p int", *((1, p) for run in runs for p in run)
    )
    runs_df = (
        add_consecutive_run_id(positions_df, ["k"], "p", "run")
        .groupBy("run")
        .agg(collect_list("p"))
    )
    assert sorted(sorted(row[1]) for row in runs_df.collect()) == runs

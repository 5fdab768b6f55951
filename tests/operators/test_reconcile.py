"""Test the four reconciliation statuses on fixed and random rows, per pair and in aggregate."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.by_hand import build_labelled_pairs
from tests.made_up import JAN, make_account_row, make_df, make_source_and_target
from tests.support import assert_same_rows
from tieout.functions.aggregates import sums
from tieout.functions.values import AMOUNT_TYPE
from tieout.operators.reconcile import (
    CORRECT,
    INCONSISTENT,
    MISSING,
    SURPLUS,
    Comparison,
    of_target,
    reconcile,
)
from tieout.operators.tallies import aggregate_pairs
from tieout.plans.recon.accounts import ACCOUNT_COMPARISON, MEASURES

ONE_MEASURE = Comparison(keys=("k",), measures=("m",))

# Each case is (source rows, target rows, expected statuses).
CASES = {
    "equal": ([("a", "10")], [("a", "10")], [CORRECT]),
    "at the tolerance": ([("a", "10.10")], [("a", "10")], [CORRECT]),
    "beyond the tolerance": ([("a", "10.11")], [("a", "10")], [INCONSISTENT]),
    "both null": ([("a", None)], [("a", None)], [CORRECT]),
    "null counts as zero": ([("a", None)], [("a", "0.05")], [CORRECT]),
    "null in the source": ([("a", None)], [("a", "5")], [SURPLUS]),
    "null in the target": ([("a", "5")], [("a", None)], [INCONSISTENT]),
    "only in the source": ([("a", "1")], [], [MISSING]),
    "only in the target": ([], [("a", None)], [SURPLUS]),
    "target without values": ([], [(None, None)], [MISSING]),
    "null keys": ([(None, "3")], [(None, "3")], [MISSING, SURPLUS]),
    "blank keys": ([("", "7")], [("", None)], [MISSING]),
    "repeated key": ([("a", "1"), ("a", "2")], [("a", "1")], [CORRECT, INCONSISTENT]),
}


@pytest.mark.parametrize("case", CASES)
def test_reconcile_assigns_expected_status(spark, case):
    *sides, expected = CASES[case]
    ddl = "fecha_corte date, k string, m decimal(29,2)"
    dfs = (
        make_df(spark, ddl, *((JAN, k, m and Decimal(m)) for k, m in rows))
        for rows in sides
    )
    assert (
        sorted(row.estado for row in reconcile(*dfs, ONE_MEASURE).collect()) == expected
    )


def random_accounts(seed, account_names):
    rng = random.Random(seed)
    amounts = [
        None,
        None,
        "-7",
        "300",
        *(str(Decimal(cents) / 100) for cents in range(-25, 26)),
    ]
    rows = [
        make_account_row(rng.choice(account_names), *rng.choices(amounts, k=2))
        for _ in range(200)
    ]
    null_row = make_account_row(None, None, None, entidad=None, formato=None)
    return [*rows, *rows[:20], *[null_row] * 9, make_account_row("rare")]


SOURCE = random_accounts(1, ["a", "b", "c", None])
TARGET = random_accounts(2, ["a", "b", "d", None])


def test_reconcile_matches_reference_on_random_rows(spark, both_paths):
    reconciled_df = reconcile(
        *make_source_and_target(spark, SOURCE, TARGET), ACCOUNT_COMPARISON
    )
    expected = [
        (*a[3:], *b[3:], status)
        for a, b, status in build_labelled_pairs(SOURCE, TARGET, {4, 5})
    ]
    columns = ["cuenta", *MEASURES]
    assert_same_rows(
        reconciled_df.select(*columns, *map(of_target, columns), "estado"), expected
    )


def test_aggregate_pairs_matches_row_level_totals(spark, both_paths):
    differences = defaultdict(list)
    for source_row, target_row, status in build_labelled_pairs(SOURCE, TARGET, {4, 5}):
        differences[source_row[3] or target_row[3], status].append(
            (source_row[4] or 0) - (target_row[4] or 0)
        )
    expected = [
        (*key, len(d), sum(d), sum(map(abs, d))) for key, d in differences.items()
    ]
    aggregated_df = aggregate_pairs(
        *make_source_and_target(spark, SOURCE, TARGET), ACCOUNT_COMPARISON, "saldo"
    )
    totals_df = aggregated_df.groupBy("cuenta", "estado").agg(
        *sums("weight", "net", "gross")
    )
    assert_same_rows(totals_df, expected)


def test_aggregates_ten_billion_pairs_without_materializing_them(spark):
    n = 100_000
    df = spark.range(n).select(
        lit(JAN).alias("fecha_corte"),
        lit("a").alias("k"),
        col("id").cast(AMOUNT_TYPE).alias("m"),
    )
    aggregated_df = aggregate_pairs(df, df, ONE_MEASURE, "m")
    totals_df = aggregated_df.groupBy("estado").agg(*sums("weight", "net", "gross"))
    expected = [(CORRECT, n, 0, 0), (INCONSISTENT, n * n - n, 0, (n**3 - n) // 3)]
    assert_same_rows(totals_df, expected)

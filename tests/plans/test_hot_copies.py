"""Test reconciliation reports on a hot key whose many-to-many join is too large to materialize."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.made_up import make_account_row, make_source_and_target
from tests.support import assert_same_rows, collect_sorted_rows
from tieout.functions.values import AMOUNT_TYPE
from tieout.plans.recon.accounts import ACCOUNT_COMPARISON, JOIN_KEY
from tieout.plans.recon.breaks import (
    draw_audit_sample,
    find_measure_differences,
    get_top_breaks,
)
from tieout.plans.recon.summaries import SWEEP_TOLERANCES, sweep_tolerances

HOT_KEY_ROWS = 100_000


def make_skewed_inputs(spark, source_balance_sql, target_balance_sql):
    """Build source and target DataFrames, each with ``HOT_KEY_ROWS`` rows sharing one join key.

    The balances are SQL expressions that can reference the ``id`` column.
    """
    key_columns = {
        name: lit(value) for name, value in zip(JOIN_KEY, make_account_row())
    }
    return [
        spark.range(HOT_KEY_ROWS)
        .withColumns({**key_columns, "saldo": expr(balance_sql).cast(AMOUNT_TYPE)})
        .withColumn("cantidad", lit(None).cast(AMOUNT_TYPE))
        .withColumnRenamed("id", id_column)
        for id_column, balance_sql in zip(
            ACCOUNT_COMPARISON.row_ids, (source_balance_sql, target_balance_sql)
        )
    ]


def test_top_breaks(spark):
    top_breaks = get_top_breaks(*make_skewed_inputs(spark, "5", "3"))
    expected = [(n + 1, 0, n, (n + 1) / HOT_KEY_ROWS**2) for n in range(10)]
    assert_same_rows(
        top_breaks.select("place", "record_id", "row_id", "running_share"), expected
    )


def test_measure_differences(spark):
    differences = find_measure_differences(
        *make_skewed_inputs(spark, "if(id = 7, -5, 5)", "if(id = 8, null, 5)")
    )
    assert_same_rows(
        differences.groupBy("cause").count(),
        [("sign", HOT_KEY_ROWS - 1), ("target_null", HOT_KEY_ROWS)],
    )


def test_audit_sample_weights_duplicate_groups_by_size(spark):
    sample = draw_audit_sample(
        *make_skewed_inputs(spark, "if(id % 5 = 0, 1, 2)", "0"), size=400
    ).collect()
    assert len({(row.record_id, row.row_id) for row in sample}) == 400
    assert {row.stratum_rows for row in sample} == {HOT_KEY_ROWS**2}
    assert statistics.mean(row.diferencia == 1 for row in sample) == pytest.approx(
        0.2, abs=0.06
    )
    assert statistics.mean(
        row.row_id / HOT_KEY_ROWS for row in sample
    ) == pytest.approx(0.5, abs=0.07)


def count_pairs_within(tolerance_cents):
    """Count ordered pairs of amounts (0 to ``HOT_KEY_ROWS`` - 1 cents) at most ``tolerance_cents`` apart."""
    return HOT_KEY_ROWS * (2 * tolerance_cents + 1) - tolerance_cents * (
        tolerance_cents + 1
    )


@pytest.fixture
def all_distinct(spark):
    return make_skewed_inputs(spark, "id / 100", "id / 100")


def test_top_breaks_with_distinct_amounts(all_distinct):
    top_breaks = get_top_breaks(*all_distinct, count=4).select(
        "place", "record_id", "row_id"
    )
    max_id = HOT_KEY_ROWS - 1
    assert collect_sorted_rows(top_breaks) == [
        (1, 0, max_id),
        (2, max_id, 0),
        (3, 0, max_id - 1),
        (4, 1, max_id),
    ]


def test_tolerance_sweep_with_distinct_amounts(all_distinct):
    match_counts = {
        tolerance: count_pairs_within(int(tolerance * 100))
        for tolerance in SWEEP_TOLERANCES
    }
    expected = [
        (tolerance, 453, n, HOT_KEY_ROWS**2 - n, 0, 0)
        for tolerance, n in match_counts.items()
    ]
    assert_same_rows(sweep_tolerances(*all_distinct), expected)


def test_audit_sample_with_distinct_amounts(all_distinct):
    strata = (
        draw_audit_sample(*all_distinct)
        .groupBy("stratum_rows", F.abs("diferencia") <= 0.1)
        .count()
    )
    n_correct = count_pairs_within(10)
    assert collect_sorted_rows(strata) == [
        (n_correct, True, 20),
        (HOT_KEY_ROWS**2 - n_correct, False, 20),
    ]

"""Test reconciliation break analysis against brute-force results and synthetic cases."""

from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tests.by_hand import edit_distance, folded, greedy_match_pairs
from tests.made_up import (
    FEB,
    JAN,
    NOON,
    make_account_row,
    extract_records,
    make_df,
    make_source_and_target,
    write_data_dir,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    fetch_sql_records,
    collect_sorted_rows,
)
from tieout.functions.aggregates import sums
from tieout.operators.four_sums import find_four_sums
from tieout.operators.reconcile import CORRECT
from tieout.operators.two_sums import find_two_sums
from tieout.plans.recon.accounts import LEDGER_KEY, read_source_and_target
from tieout.plans.recon.bridge import (
    build_account_crosswalk,
    build_difference_bridge,
    recon_account_crosswalk,
    recon_difference_bridge,
)
from tieout.plans.recon.offsetting import (
    GROUPING_STRATEGIES,
    _heuristic_memberships,
    find_offsetting_groups,
    recon_offsetting_groups,
)
from tieout.plans.recon.rematching import (
    recon_key_near_matches,
    recon_residual_matching,
)
from tieout.plans.recon.repair import merge_extract, store_balances
from tieout.plans.recon.segments import find_break_segments, recon_break_segments
from tieout.plans.recon.summaries import SYSTEMS, WAREHOUSE, compare_origins
from tieout.sources.schemas import REPORT_ROWS
from tieout.sources.tables import Tables
from tieout.sql_forms import build_sql_query


@pytest.fixture(scope="module")
def unpaired(small_data):
    """Return all (missing, surplus) row pairs that share a cut-off date and form."""
    status_rows = fetch_sql_records("recon_status", small_data)
    eligible_rows = [
        row
        for row in status_rows
        if None not in (row.fecha_corte, row.formato, row.entidad)
    ]
    missing = [
        row for row in eligible_rows if row.row_id is None and row.saldo is not None
    ]
    surplus = [
        row
        for row in eligible_rows
        if row.record_id is None and row.saldo_az is not None
    ]
    pairs = product(missing, surplus)
    return [
        (a, b)
        for a, b in pairs
        if (a.fecha_corte, a.formato) == (b.fecha_corte, b.formato)
    ]


def test_near_matches_agree_with_brute_force(spark, small_data, unpaired):
    distances = (
        (a.record_id, b.row_id, edit_distance(folded(a.cuenta), folded(b.cuenta)))
        for a, b in unpaired
        if a.saldo == b.saldo_az and None not in (a.cuenta, b.cuenta)
        if folded(a.entidad) == folded(b.entidad)
    )
    expected = [row for row in distances if row[2] <= 2]
    assert_same_rows(recon_key_near_matches(spark, small_data), expected)


def test_residual_matches_agree_with_greedy_reference(spark, small_data, unpaired):
    candidates = (
        (a.record_id, b.row_id, a.saldo - b.saldo_az)
        for a, b in unpaired
        if a.entidad == b.entidad and abs(a.saldo - b.saldo_az) <= 1
    )
    assert_same_rows(
        recon_residual_matching(spark, small_data), greedy_match_pairs(candidates)
    )


def test_break_segments_match_brute_force(spark, awkward_data):
    rows = fetch_sql_records("recon_status", awkward_data)
    break_rate = Fraction(sum(row.estado != CORRECT for row in rows), len(rows))
    expected = []

    def get_segments(row):
        candidates = product(*({None, getattr(row, name)} for name in LEDGER_KEY))
        return [segment for segment in candidates if segment.count(None) in (1, 2)]

    for step in range(1, 11):
        row_counts = Counter(segment for row in rows for segment in get_segments(row))
        break_counts = Counter(
            s for row in rows if row.estado != CORRECT for s in get_segments(row)
        )
        excess = {
            segment: break_counts[segment] - break_rate * row_counts[segment]
            for segment in collect_sorted_rows(row_counts)
        }
        best = max(excess, key=excess.get)
        if excess[best] <= 0:
            break
        expected.append(
            (step, *best, row_counts[best], break_counts[best], float(excess[best]))
        )
        rows = [row for row in rows if best not in get_segments(row)]
    assert_same_rows(recon_break_segments(spark, awkward_data), expected)
    assert_same_rows(
        find_break_segments(*read_source_and_target(spark, awkward_data), contenders=6),
        expected,
    )


def test_finds_injected_offsetting_groups(spark):
    def make_accounts(**ledgers):
        numbered = (
            (name, *row) for name, rows in ledgers.items() for row in enumerate(rows)
        )
        return [
            make_account_row(str(n), saldo, n, entidad=name)
            for name, n, saldo in numbered
        ]

    source = make_accounts(thirds=[100], pairs=["10.01", 555, "20.50"], cent_off=[50])
    target = make_accounts(
        thirds=["33.33", 7777, "33.33", 8888, "33.34"],
        pairs=["5.51", 999, 25],
        cent_off=["50.01"],
    )
    for n_rows in (6, 7, 1000):
        noise_amounts = [1000 + 7 * n for n in range(n_rows - 2)]
        source += make_accounts(**{f"among {n_rows}": [100]})
        target += make_accounts(**{f"among {n_rows}": [30, *noise_amounts, 70]})
    groups_df = find_offsetting_groups(*make_source_and_target(spark, source, target))
    summary_df = groups_df.groupBy("entidad", "n_missing", "n_surplus", "total").count()
    expected = [("thirds", 1, 3, 100, 4), ("pairs", 2, 2, Decimal("30.51"), 4)]
    assert_same_rows(
        summary_df, expected + [(f"among {n}", 1, 2, 100, 3) for n in (6, 7, 1000)]
    )
    false_match_probs = dict(
        groups_df.groupBy("entidad").agg(F.max("chance")).collect()
    )
    assert (
        false_match_probs["among 6"] < false_match_probs["among 7"] < 0.01
        and false_match_probs["among 1000"] > 0.9
    )


def test_finds_groups_of_unrelated_rows_within_six_rows_and_small_groups_at_any_distance(
    spark,
):
    def make_ledger(name, amounts, positions, noise_scale):
        amount_by_position = dict(zip(positions, amounts))
        saldos = (
            amount_by_position.get(n, noise_scale * (n + 1))
            for n in range(max(positions) + 1)
        )
        return [
            make_account_row(str(n), saldo, n, entidad=name)
            for n, saldo in enumerate(saldos)
        ]

    small_groups = [([100], [20, 30, 50]), ([41, 59], [27, 73]), ([100], [40, 20, 40])]
    nearby_groups = [*small_groups, ([100], [10, 20, 30, 40])]
    cases = [
        (*group, indices)
        for group in nearby_groups
        for indices in combinations(range(6), len(group[1]))
    ]
    small_groups += [([-20, 45, 75], [100]), ([50, 50], [27, 73])]
    cases += [(*group, (0, 17, 39)) for group in small_groups]
    # Negative case: these amounts net to zero only if a row is double-counted.
    source = make_ledger("no", [100], [9], 10**3)
    target = make_ledger("no", [20, 40], [0, 9], 10**7)
    expected = []
    for n, (missing, surplus, positions) in enumerate(cases):
        source += make_ledger(str(n), missing, positions, 10**3)
        target += make_ledger(str(n), surplus, positions, 10**7)
        expected.append(
            (str(n), len(missing), len(surplus), 100, len(missing + surplus))
        )
    groups_df = find_offsetting_groups(*make_source_and_target(spark, source, target))
    assert_same_rows(
        groups_df.groupBy("entidad", "n_missing", "n_surplus", "total").count(),
        expected,
    )


def test_two_sums_match_brute_force(spark):
    rng, large_amount = Random(0), 10**25
    addends = [rng.randint(-300, 300) for _ in range(40)] + [
        1001,
        1001,
        2003,
        large_amount,
    ]
    totals = [*range(-600, 600, 7), 2002, 4006, large_amount + 2003]
    pair_by_sum = {a + b: (a, b) for a, b in combinations(sorted(addends), 2)}
    dfs = (
        make_df(
            spark, "k int, cents decimal(31,0)", *((1, Decimal(n)) for n in amounts)
        )
        for amounts in (totals, addends)
    )
    expected = [
        (1, total, *pair_by_sum[total]) for total in totals if total in pair_by_sum
    ]
    assert_same_rows(find_two_sums(*dfs, ["k"], tile_amounts=20), expected)


def test_four_sums_match_brute_force_without_joins(spark):
    rng, large_amount = Random(0), 10**25
    ledgers = [
        [
            [rng.randint(-max_amount, max_amount) for _ in range(n_rows)]
            for n_rows in sizes
        ]
        for max_amount in (4, 30, 2000)
        for sizes in ((1, 3), (2, 2), (6, 1), (18, 14))
    ]
    ledgers.append([[large_amount, 5, 9, -large_amount], [large_amount + 2, 3, 3, 3]])
    candidates = []
    for k, ledger in enumerate(ledgers):
        for side, (side_amounts, other_amounts) in enumerate((ledger, ledger[::-1])):
            pair_by_sum = {
                a + b: (a, b) for a, b in combinations(sorted(side_amounts), 2)
            }
            pairs = [
                pair_by_sum[a + b]
                for a, b in combinations(other_amounts, 2)
                if a + b in pair_by_sum
            ]
            triples = [
                (*pair_by_sum[a + b], c)
                for a, b, c in combinations(sorted(side_amounts), 3)
            ]
            candidates += [
                (k, side, subset)
                for subset in pairs + [t for t in triples if sum(t) in other_amounts]
            ]
    totals_df = make_df(
        spark, "total decimal(32,0)", *{(Decimal(sum(s)),) for _, _, s in candidates}
    )
    priority_by_total = dict(totals_df.select("total", xxhash64("total")).collect())
    candidates.sort(
        key=lambda candidate: (priority_by_total[sum(candidate[2])], candidate[2]),
        reverse=True,
    )
    expected = {
        (k, side, cents): list(amounts)
        for k, side, amounts in candidates
        for cents in amounts
    }

    rows = (
        (k, s, Decimal(n))
        for k, sides in enumerate(ledgers)
        for s in (0, 1)
        for n in sides[s]
    )
    df = make_df(spark, "k int, side int, cents decimal(31,0)", *rows)
    for pairs_per_chunk in (7, 10**6):
        result_df = find_four_sums(df, ["k"], pairs_per_chunk)
        assert {row[:3]: row.amounts for row in result_df.collect()} == expected
        assert "Join" not in get_physical_plan(result_df)


def test_nearby_rows_are_grouped_only_if_they_can_offset(spark):
    amounts = [(0, 3), *((1, 2**n) for n in range(12))]
    df = make_df(
        spark,
        "fecha_corte date, formato int, entidad string, side int, id long, saldo decimal(29,2)",
        *(
            (JAN, 453, "Sur", side, n, Decimal(saldo))
            for n, (side, saldo) in enumerate(amounts)
        ),
    )
    df = df.selectExpr(
        "*", "id AS cantidad", "CAST(saldo * 100 AS decimal(31,0)) AS cents"
    )
    nearby_df = _heuristic_memberships(df).filter(
        col("bond") == GROUPING_STRATEGIES.index("booked_nearby")
    )
    assert_same_rows(nearby_df.select("saldo"), [(1,), (2,)])


def test_offsetting_groups_net_to_zero_are_disjoint_and_recover_splits(
    spark, small_data
):
    members = recon_offsetting_groups(spark, small_data).collect()
    net_by_group = Counter()
    for row in members:
        net_by_group[row.group_id, row.fecha_corte, row.entidad] += (
            -row.saldo if row.row_id else row.saldo
        )
    assert set(net_by_group.values()) == {0}
    assert len({(row.record_id, row.row_id) for row in members}) == len(members)
    splits = fetch_sql_records("recon_split_matches", small_data)
    exact_split_ids = {
        row.row_ids[0] for row in splits if row.saldo and row.saldo == row.saldo_az
    }
    assert (
        len(exact_split_ids & {row.row_id for row in members})
        >= 0.95 * len(exact_split_ids)
        > 0
    )


def test_difference_bridge_classifies_each_injected_cause(spark):
    source = [
        make_account_row(*row)
        for row in (("same", "1.05"), ("sign", "2"), ("twice", "4"))
    ]
    target = [
        make_account_row(*row)
        for row in (("same", "1"), ("sign", "-2"), *[("twice", "4")] * 2)
    ]
    source += [
        make_account_row(*row)
        for row in (("CRÉDITO", "10"), ("whole", "30"), ("old number", "50"))
    ]
    target += [
        make_account_row(*row)
        for row in (("credito", "10"), ("whole /1", "14"), ("whole /2", "16"))
    ]
    source += [
        make_account_row("late", "70"),
        make_account_row("lost", "90"),
        make_account_row(None, "110"),
    ]
    target += [
        make_account_row("late", "70", day=FEB),
        make_account_row("another", "50.5"),
    ]
    source += [make_account_row("short", "1000")]
    target += [make_account_row("short /1", "1"), make_account_row("short /2", "2")]
    expected = [
        (JAN, "within_tolerance", 1, 1, Decimal("0.05")),
        (JAN, "sign", 1, 1, 4),
        (JAN, "repeated_key", 1, 2, -4),
        (JAN, "respelled", 1, 1, 0),
        (JAN, "split", 1, 2, 0),
        (JAN, "renumbered", 1, 1, Decimal("-0.5")),
        (JAN, "date_shift", 1, 0, 70),
        (FEB, "date_shift", 0, 1, -70),
        (JAN, "unexplained", 2, 2, 90 + 997),
        (JAN, "incomplete_key", 1, 0, 110),
    ]
    assert_same_rows(
        build_difference_bridge(*make_source_and_target(spark, source, target)),
        expected,
    )


def test_difference_bridge_matches_control_totals(spark, awkward_data):
    totals_sql = f"""
        SELECT fecha_corte, sum(n_source), sum(n_target), sum(saldo - saldo_az)
        FROM ({build_sql_query("recon_control_totals")}) GROUP BY ALL
    """
    bridge_by_date = recon_difference_bridge(spark, awkward_data).groupBy("fecha_corte")
    expected = connect_duckdb(awkward_data).sql(totals_sql).fetchall()
    assert_same_rows(
        bridge_by_date.agg(*sums("n_source", "n_target", "diferencia")), expected
    )


def test_crosswalk_requires_dominant_mapping_on_multiple_cutoff_dates(spark):
    monthly_mappings = {
        "steady": "aab",
        "once": "c",
        "torn": "ddee",
        "rival": "ff",
        "other rival": "ff",
    }
    source, target = [], []
    for n, (source_account, target_accounts) in enumerate(monthly_mappings.items()):
        for month, target_account in enumerate(target_accounts, 1):
            source.append(
                make_account_row(source_account, 100 * n, day=date(2024, month, 28))
            )
            target.append(
                make_account_row(target_account, 100 * n + 1, day=date(2024, month, 28))
            )
    crosswalk_df = build_account_crosswalk(
        *make_source_and_target(spark, source, target)
    )
    result_df = crosswalk_df.select("cuenta", "cuenta_az", "n_cuts", "share")
    assert_same_rows(result_df, [("steady", "a", 2, 2 / 3)])


def test_crosswalk_query_reads_from_data_directory(spark, folder):
    days = (JAN, FEB)
    source_balances = {"old": 50, "same": 9}
    lines = [
        f"{day},453,Sur,{name},{saldo},1"
        for day in days
        for name, saldo in source_balances.items()
    ]
    target_balances = product(days, {"new": 50.0, "same": 9.0}.items())
    report_rows = [
        (n, day, "CARTERA", 453, "Sur", *row, 1, NOON)
        for n, (day, row) in enumerate(target_balances)
    ]
    tables = {
        "extract_records": extract_records(
            spark, {("teradata", 1, "f"): ["a,b,c,d,e,f", *lines]}
        ),
        "report_rows": make_df(spark, REPORT_ROWS, *report_rows),
    }
    crosswalk_df = recon_account_crosswalk(spark, write_data_dir(tables, folder))
    assert_same_rows(crosswalk_df, [(453, "Sur", "old", "new", 2, JAN, FEB, 1.0)])


def test_warehouse_totals_exclude_extracts_regardless_of_origin_name(spark):
    files = {
        (origin, 4, "f"): ["day,name,total", "2024-01-31,Sur,5"] for origin in SYSTEMS
    }
    records_df = extract_records(spark, files).withColumn("extracto", lit("totales"))
    comparison_df = compare_origins(
        records_df, make_df(spark, REPORT_ROWS), "PROVISIONES"
    )
    assert_same_rows(comparison_df, [(JAN, "Sur", 5, 5, None, WAREHOUSE)])


def test_merge_extract_is_idempotent_for_keys_and_measures(spark, awkward_data, folder):
    balances_table = store_balances(
        Tables(spark, awkward_data)["report_rows"], folder / "balances"
    )
    source_df, _ = read_source_and_target(spark, awkward_data)
    merge_extract(balances_table, source_df)
    inserted_rows = (
        balances_table.read().filter("action = 'inserted' AND formato = 453").collect()
    )
    assert inserted_rows and all(
        row.informe and row.cargado_en for row in inserted_rows
    )
    after_first_merge = balances_table.read().drop("action").toArrow()
    merge_extract(balances_table, source_df)
    assert_same_rows(balances_table.read().drop("action"), after_first_merge)

"""Check how often loads shuffle, scan and copy wide rows when automatic broadcast joins are disabled."""

import re

import pytest

from tests.made_up import FEB, JAN, NOON, make_form_row, make_form_tables, make_df
from tests.support import assert_same_rows, get_physical_plan
from tieout.operators.joins import lookup_join
from tieout.plans.facts import FACT_DATE
from tieout.plans.facts.changes import delete_facts
from tieout.plans.facts.storage import create_working_copy
from tieout.plans.forms import FORM_TRANSMISSION_KEY
from tieout.plans.forms.arranging import repartition_for_write
from tieout.plans.forms.backfill import backfill
from tieout.plans.forms.balance import count_expected_facts
from tieout.plans.forms.batches import (
    PROCESS_NAME,
    register_table,
    register_transmissions,
)
from tieout.plans.forms.layout import LAYOUT_DIMENSIONS
from tieout.plans.forms.load import FormLoad, create_load_on_copy
from tieout.plans.forms.parallel_loads import load_entities_concurrently
from tieout.plans.forms.typed_facts import with_line_dates
from tieout.plans.forms.verification import form_load_then_recon
from tieout.sizing import SMALL_INPUT_BYTES, cluster_by
from tieout.sources.schemas import BATCH_REGISTER, FORM_FACTS
from tieout.sources.scratch import materialize
from tieout.sources.stored_table import StoredTable
from tieout.streaming.forms import ContinuousLoad

ROWS = [
    make_form_row(),
    make_form_row(form="454"),
    make_form_row(entity=8, cidt=None),
    make_form_row(day=FEB),
]


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def large_load(spark, settings):
    """Create a load that reads ``ROWS`` from a single file and treats it as a large input."""
    settings({SMALL_INPUT_BYTES: 0})
    tables = with_small_layout(make_form_tables(spark, *ROWS))
    return create_load_on_copy(
        tables | {"form_rows": materialize(tables["form_rows"].coalesce(1))}
    )


@pytest.fixture
def rows_and_scanned(spark, monkeypatch):
    """Stub ``FormLoad.run`` to record its input row count and the total rows in those rows' files."""
    row_counts = []

    def record_row_counts(_, rows):
        files = [name for (name,) in rows.selectExpr("input_file_name()").collect()]
        row_counts.append(
            (len(files), spark.read.parquet(*set(files)).count() if files else 0)
        )

    monkeypatch.setattr(FormLoad, "run", record_row_counts)
    return row_counts


@pytest.fixture
def staged_plans(monkeypatch):
    """Capture the physical plans that loads use to compute new facts."""
    plans = []
    original_prepared_append = StoredTable.prepared_append

    def capture_plan(table, rows, **options):
        plans.append(get_physical_plan(rows, "formatted"))
        return original_prepared_append(table, rows, **options)

    monkeypatch.setattr(StoredTable, "prepared_append", capture_plan)
    return plans


@pytest.fixture
def rewrite_plans(monkeypatch):
    """Capture the physical plans that deletes use to compute the retained facts."""
    plans, original_rewrite = [], StoredTable.rewrite

    def capture_plan(table, partitions, rows):
        plans.append(get_physical_plan(rows, "formatted"))
        original_rewrite(table, partitions, rows)

    monkeypatch.setattr(StoredTable, "rewrite", capture_plan)
    return plans


def shuffles(plan):
    """Count the shuffles in a formatted physical plan."""
    return plan.count(") Exchange\n")


def wide_shuffles(plan):
    """Count the shuffles in a formatted physical plan that include the raw balance column (``col4``)."""
    return len(re.findall(r"\) Exchange\nInput .*\bcol4#", plan))


def with_small_layout(tables):
    """Add broadcast hints to the layout dimensions, which stay small regardless of input size."""
    return tables | {name: tables[name].hint("broadcast") for name in LAYOUT_DIMENSIONS}


def test_repartition_for_write_matches_lookup_join(spark, both_paths):
    duplicate_key_rows = [
        make_form_row(col1=opening_date)
        for opening_date in ("1012024", "2012024", None)
    ]
    null_key_rows = [make_form_row(entity=8, line=None)] * 2
    other_rows = [
        make_form_row(day=FEB, cidt="t2"),
        make_form_row(day=FEB, cidt="left out", col1="3012024"),
    ]
    rows = make_form_tables(
        spark, *ROWS, *duplicate_key_rows, *null_key_rows, *other_rows
    )["form_rows"]
    transmissions = (
        rows.select(*FORM_TRANSMISSION_KEY).distinct().filter("NOT cidt <=> 'left out'")
    )
    entity_id_sql = (
        "explode(if(codigo_entidad = 7, array(1L, 2L), array(NULL))) AS ent_id"
    )
    transmissions = transmissions.selectExpr(
        "*", "xxhash64(cidt) AS sk_lote", entity_id_sql
    )
    expected = lookup_join(
        with_line_dates(rows),
        transmissions,
        FORM_TRANSMISSION_KEY,
        "inner",
        nulls_match=True,
    )
    assert_same_rows(repartition_for_write(rows, transmissions), expected)


def test_repartition_for_write_shuffles_wide_rows_once(spark):
    rows = make_form_tables(spark, *ROWS)["form_rows"]
    transmissions = (
        rows.select(*FORM_TRANSMISSION_KEY)
        .distinct()
        .selectExpr("*", "1L AS sk_lote", "1L AS ent_id")
    )
    assert (
        wide_shuffles(
            get_physical_plan(repartition_for_write(rows, transmissions), "formatted")
        )
        == 1
    )


def test_count_expected_facts_does_not_shuffle_wide_rows(spark):
    tables = with_small_layout(make_form_tables(spark, *ROWS))
    assert (
        wide_shuffles(
            get_physical_plan(
                count_expected_facts(tables["form_rows"], tables), "formatted"
            )
        )
        == 0
    )


def test_backfill_step_scans_only_its_own_rows(large_load, rows_and_scanned):
    backfill(large_load, large_load.tables["form_rows"], "year")
    assert rows_and_scanned == [(3, 3), (1, 1)]


def test_concurrent_entity_loads_scan_only_their_own_rows(large_load, rows_and_scanned):
    known_entity_df = large_load.tables["form_rows"]
    unknown_entity_df = known_entity_df.filter("codigo_entidad = 8").replace(
        8, 99, "codigo_entidad"
    )
    load_entities_concurrently(
        large_load, materialize(known_entity_df.union(unknown_entity_df).coalesce(1)), 2
    )
    assert sorted(rows_and_scanned) == [(1, 1), (4, 4)]


def test_micro_batch_copies_only_affected_rows_from_earlier_batches(
    large_load, folder, monkeypatch
):
    row_counts = []

    def record_row_counts(_, rows):
        copied_files = [name for name in rows.inputFiles() if "/accepted/" not in name]
        row_counts.append(
            (rows.count(), rows.sparkSession.read.parquet(*copied_files).count())
        )

    monkeypatch.setattr(FormLoad, "run", record_row_counts)
    job = ContinuousLoad(large_load, folder / "accepted")
    rows = large_load.tables["form_rows"]
    job.absorb(rows, 0)
    job.absorb(rows.filter("codigo_entidad = 8"), 1)
    assert row_counts == [(4, 0), (2, 1)]


def test_load_shuffles_wide_rows_once_before_writing_facts(large_load, staged_plans):
    large_load.run(large_load.tables["form_rows"])
    assert list(map(wide_shuffles, staged_plans)) == [1]


def test_load_then_recon_shuffles_wide_rows_once(spark, staged_plans, monkeypatch):
    tables = with_small_layout(make_form_tables(spark, *ROWS))
    monkeypatch.setattr("tieout.plans.forms.verification.Tables", lambda *_: tables)
    assert form_load_then_recon(spark, "").filter("n = 1").count() == len(ROWS)
    assert list(map(wide_shuffles, staged_plans)) == [1]


@pytest.mark.parametrize(
    ("n_going", "n_shuffles"), [(1, 0), (7, 2), (8, 2), (13, 0), (14, 0)]
)
def test_delete_shuffles_facts_only_if_many_groups_are_deleted_and_many_retained(
    spark, hot_paths, rewrite_plans, n_going, n_shuffles
):
    entities = [*range(7), None, *range(7, 13)]
    stored_rows = [
        {"fcsc_for_id": 1, FACT_DATE: JAN, "fcsc_ent_id": entity} for entity in entities
    ]
    facts = create_working_copy(make_df(spark, FORM_FACTS, *stored_rows * 2))
    unmatched_rows = [
        stored_rows[-1] | {FACT_DATE: FEB},
        stored_rows[-1] | {"fcsc_ent_id": 99},
    ]
    delete_keys = make_df(
        spark, FORM_FACTS, *stored_rows[:n_going] * 3, *unmatched_rows
    ).select(*stored_rows[0])
    assert delete_facts(facts, delete_keys) == 2 * n_going
    assert_same_rows(facts.read().select("fcsc_ent_id"), zip(entities[n_going:] * 2))
    assert list(map(shuffles, rewrite_plans)) == [n_shuffles]


def test_register_transmissions_assigns_batch_ids_in_one_shuffle(spark, folder):
    batches = [(7, "t1", 5), (7, "t1", 3), (8, None, 4), (9, "t1", 4)]
    entries = [(8, PROCESS_NAME, JAN, 1, *batch, NOON) for batch in batches]
    register = register_table(folder / "register")
    register.create(make_df(spark, BATCH_REGISTER, *entries))
    transmissions = make_form_tables(spark, *ROWS)["form_rows"].select(
        *FORM_TRANSMISSION_KEY
    )
    assigned_df = register_transmissions(register, transmissions)
    # With broadcast joins disabled, joining the small shared-batch lookup adds two shuffles.
    assert shuffles(get_physical_plan(assigned_df, "formatted")) == 1 + 2
    actual = assigned_df.selectExpr(
        "codigo_entidad", "least(sk_lote, 6)", "batch_is_shared"
    )
    assert_same_rows(
        actual, [(7, 3, False), (7, 3, False), (8, 4, True), (7, 6, False)]
    )


def test_balance_labels_are_partitioned_by_cut_date_without_extra_shuffle(
    spark, monkeypatch
):
    tables = with_small_layout(make_form_tables(spark, *ROWS))
    shuffled_columns = set()

    def capture_shuffled_columns(rows, columns):
        shuffled_columns.update(rows.columns)
        return cluster_by(rows, columns)

    monkeypatch.setattr("tieout.plans.forms.verification.Tables", lambda *_: tables)
    monkeypatch.setattr(
        "tieout.sources.stored_table.cluster_by", capture_shuffled_columns
    )
    labels = form_load_then_recon(spark, "")
    assert "sk_lote" in shuffled_columns and "estado" not in shuffled_columns
    partition_labels = labels.selectExpr(
        "element_at(split(input_file_name(), '/'), -2)", "estado"
    )
    assert_same_rows(
        partition_labels,
        [(f"fecha_corte={row['fecha_corte']}", "correcto") for row in ROWS],
    )

"""Tests for form loads: full, single-submission and concurrent loads, reruns and failure recovery."""

import json
from collections import ChainMap
from datetime import date
from threading import Barrier

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.made_up import (
    FEB,
    JAN,
    MAR,
    NOON,
    make_form_row,
    form_rows,
    make_form_tables,
    make_df,
    write_data_dir,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    list_parquet_files,
    get_physical_plan,
    stopping_at,
    mask_new_batch_ids,
)
from tieout.operators.joins import lookup_join
from tieout.plans.facts import FACT_DATE, FACT_PARTITION_COLUMNS
from tieout.plans.facts.changes import (
    MAINTENANCE_BATCH_ID,
    backfill_entities,
    purge_superseded,
)
from tieout.plans.facts.relinking import facts_relink_layout, relink_layout
from tieout.plans.facts.storage import fact_table, create_working_copy
from tieout.plans.forms.backfill import backfill, simulate_restart
from tieout.plans.forms.batches import PROCESS_NAME, assign_batches, register_table
from tieout.plans.forms.layout import LAYOUT_DIMENSIONS
from tieout.plans.forms.load import FormLoad, create_load_on_copy
from tieout.plans.forms.load_queue import (
    LOADED,
    NEW,
    NOTHING_TO_LOAD,
    OUTDATED,
    get_load_states,
)
from tieout.plans.forms.parallel_loads import (
    BRISK_RETRY,
    get_entity_outcomes,
    load_entities_concurrently,
    load_forms_concurrently,
)
from tieout.plans.forms.run_log import FAILED, RUNNING, SUCCESSFUL
from tieout.plans.forms.single_load import (
    Submission,
    simulate_load_failures,
    form_load_one,
    reload_submission,
)
from tieout.plans.forms.warehouse import Warehouse
from tieout.session import map_in_parallel
from tieout.sources.claims import RetryPolicy, WriteConflict
from tieout.sources.schemas import BATCH_REGISTER, TABLE_SCHEMAS, FORM_FACTS
from tieout.sources.scratch import materialize
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables

ROWS = [
    make_form_row(),
    make_form_row(form="454"),
    make_form_row(entity=8, cidt=None),
    make_form_row(entity=99),
    make_form_row(day=FEB),
]
LOAD_PARAMS = {
    "form": "453",
    "cut_date": "2024-01-31",
    "entity_type": "1",
    "entity_code": "7",
}
FAST_RETRY_POLICY = RetryPolicy(retries=1, pause=0.01)


def balances(load):
    facts = load.warehouse.facts.read().dropna(subset=["fcsc_columna_valor"])
    return sorted(row.fcsc_columna_valor for row in facts.collect())


def get_logged_statuses(load):
    return [row.status for row in load.log.entries().orderBy("logged_at").collect()]


def get_pending_load_states(load, rows):
    tables = ChainMap(load.warehouse.tables(), load.tables)
    return get_load_states(rows, tables).select("codigo_entidad", "state")


def make_tables_with_register(spark, batch_id_by_entity, *rows):
    """Build form tables with a batch id registered for each given entity's January transmission."""
    entries = [
        (8, PROCESS_NAME, JAN, 1, entity, "t1", n, NOON)
        for entity, n in batch_id_by_entity.items()
    ]
    return make_form_tables(spark, *rows) | {
        "batch_register": make_df(spark, BATCH_REGISTER, *entries)
    }


def test_full_load_matches_reference_and_is_idempotent(spark, awkward_data):
    load = create_load_on_copy(Tables(spark, awkward_data))
    stored_tables = (load.warehouse.facts, load.warehouse.register)
    states = []
    for _ in range(2):
        load.run(load.tables["form_rows"])
        states.append([table.read().toArrow() for table in stored_tables])
    for after_first_run, after_second_run in zip(*states):
        assert_same_rows(after_second_run, after_first_run)
    facts = mask_new_batch_ids(load.warehouse.facts.read(), awkward_data)
    assert_same_rows(facts, run_reference_sql("facts_after_load", awkward_data))
    entries = load.log.entries().select(
        "process_code", "status", col("sk_lote").isNull()
    )
    assert_same_rows(
        entries.distinct(), [("1005", RUNNING, False), ("1005", SUCCESSFUL, False)]
    )
    states = {
        row.state
        for row in get_pending_load_states(load, load.tables["form_rows"]).collect()
    }
    assert LOADED in states and states <= {LOADED, NOTHING_TO_LOAD}


def test_single_submission_load_matches_full_load_of_filtered_input(
    spark, tiny_data, folder
):
    tables = {
        name: Tables(spark, tiny_data)[name] for name in (*TABLE_SCHEMAS, "form_rows")
    }
    tables["form_rows"] = Submission("453", date(2024, 9, 30), 1, 7).rows_in(
        tables["form_rows"]
    )
    assert "EqualTo(codigo_entidad,7)" in get_physical_plan(
        tables["form_rows"], "formatted"
    )
    expected = run_reference_sql("facts_after_load", write_data_dir(tables, folder))
    assert_same_rows(
        mask_new_batch_ids(form_load_one(spark, tiny_data), tiny_data), expected
    )


def test_batches_are_reused_or_registered_once(spark, awkward_data, folder):
    tables = Tables(spark, awkward_data)
    register = register_table(folder)
    existing_df = tables["batch_register"]
    register.append(existing_df)
    assigned_df = materialize(assign_batches(register, tables["form_rows"]))
    assert_same_rows(
        assigned_df.drop("sk_lote"),
        run_reference_sql("registered_batches", awkward_data),
    )
    assert assigned_df.filter("NOT is_new AND sk_lote <> registered_lote").isEmpty()
    new_ids = [row.sk_lote for row in assigned_df.filter("is_new").collect()]
    assert (
        len(set(new_ids) - {row.sk_lote for row in existing_df.collect()})
        == len(new_ids)
        > 0
    )

    expected_on_rerun = [
        (*row[:4], row.sk_lote, False, row.sk_lote) for row in assigned_df.collect()
    ]
    assert_same_rows(assign_batches(register, tables["form_rows"]), expected_on_rerun)
    assert existing_df.exceptAll(register.read()).isEmpty()
    assert register.read().count() == existing_df.count() + len(new_ids)


@pytest.mark.parametrize(
    ("homologation", "filing_type"),
    [(("5", "TRUE"), 5), (("5", "False"), 1), (("", "true"), 1), (("5", ""), 1)],
)
def test_homologated_type_applies_only_when_flag_is_set(homologation, filing_type):
    assert (
        Submission.parse(*LOAD_PARAMS.values(), *homologation).entity_type
        == filing_type
    )


def test_invalid_request_leaves_facts_unchanged(spark):
    load = create_load_on_copy(make_form_tables(spark, *ROWS))
    for invalid_params in (
        {"cut_date": "2024-02-30"},
        {"homologated": "maybe"},
        {"entity_code": "5"},
    ):
        response = json.loads(reload_submission(load, **(LOAD_PARAMS | invalid_params)))
        assert response["state"] is False and FAILED in response["logs"][-1]
    assert (balances(load), get_logged_statuses(load)) == ([], [FAILED])


def test_schema_mismatch_does_not_delete_facts(spark):
    load = create_load_on_copy(make_form_tables(spark, make_form_row()))
    load.run(load.tables["form_rows"])
    with pytest.raises(AnalysisException):
        load.run(load.tables["form_rows"].drop("consecutivo"))
    assert (balances(load), get_logged_statuses(load)) == (
        [100.5],
        [RUNNING, SUCCESSFUL, RUNNING, FAILED],
    )


def test_reload_rewrites_only_affected_entity_bucket(spark, folder):
    tables = make_form_tables(spark, *ROWS)
    unregistered_df = make_df(
        spark, FORM_FACTS, {"fcsc_for_id": 1, FACT_DATE: MAR, "sk_lote": 500}
    )
    warehouse = Warehouse.create(
        folder, unregistered_df, tables["batch_register"], entity_buckets=64
    )
    FormLoad.into(warehouse, tables).run(tables["form_rows"])
    files_before = list_parquet_files(warehouse.facts.folder)

    load = FormLoad.into(
        Warehouse.open(folder), make_form_tables(spark, make_form_row(balance="7"))
    )
    assert json.loads(reload_submission(load, **LOAD_PARAMS))["state"] is True
    assert balances(load) == [7.0, *[100.5] * 4]
    assert len(files_before - list_parquet_files(warehouse.facts.folder)) == 1
    assert warehouse.register.read().filter("sk_lote <= 500").isEmpty()


def test_open_rejects_missing_warehouse_and_create_rejects_non_empty_folder(
    spark, folder
):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(folder)
    (folder / "other.json").write_json(1)
    with pytest.raises(FileExistsError):
        Warehouse.create(
            folder, make_df(spark, FORM_FACTS), make_df(spark, BATCH_REGISTER)
        )


def test_load_can_be_rerun_after_interruption_at_any_step(spark):
    load = create_load_on_copy(make_form_tables(spark, *ROWS))
    load.run(load.tables["form_rows"])
    resubmitted_df = form_rows(
        spark,
        make_form_row(balance="1", cidt="t2"),
        make_form_row(entity=99, balance="2"),
    )
    for step in (
        (StoredTable, "_write_no_rows", True),
        (FormLoad, "store_facts", True),
    ):
        with stopping_at(*step):
            load.run(resubmitted_df)
    load.run(resubmitted_df)
    assert balances(load) == [1.0, 2.0, *[100.5] * 3]
    assert load.warehouse.register.read().count() == 5


def test_backfill_skips_completed_loads(spark):
    load = create_load_on_copy(make_form_tables(spark))
    backfill(load, form_rows(spark, make_form_row()), "year")
    changed = (
        make_form_row(balance="1"),
        make_form_row(entity=8, balance="2"),
        make_form_row(day=FEB, form="?"),
    )
    log = backfill(load, form_rows(spark, *changed), "year")
    assert balances(load) == [2.0, 100.5]
    assert_same_rows(
        log.outcomes().select("attempt", "n_facts"), [(1, 2), (2, 2), (2, 0)]
    )


def test_concurrent_independent_loads_share_batches_without_data_loss(spark):
    tables = make_form_tables(spark)
    warehouse_dir = create_load_on_copy(tables).warehouse.folder
    retry_policy = RetryPolicy(retries=300, pause=0.3)
    loads = [
        FormLoad.into(Warehouse.open(warehouse_dir), tables, retry=retry_policy)
        for _ in range(3)
    ]
    map_in_parallel(lambda n: loads[n].run(form_rows(spark, ROWS[n])), range(3))
    warehouse = Warehouse.open(warehouse_dir)
    assert balances(loads[0]) == [100.5] * 3
    used_batch_ids = warehouse.facts.read().select("sk_lote").distinct()
    assert_same_rows(used_batch_ids, warehouse.register.read().select("sk_lote"))
    assert used_batch_ids.count() == 2


def test_interrupted_backfill_does_not_start_later_dates(spark):
    load = create_load_on_copy(
        make_form_tables(spark, *(make_form_row(day=day) for day in (MAR, JAN, FEB)))
    )
    entries = (
        simulate_restart(load, load.tables["form_rows"], FEB)
        .entries()
        .orderBy("logged_at")
    )
    assert entries.select("attempt", "fecha_corte", "status").collect() == [
        *((1, JAN, RUNNING), (1, JAN, SUCCESSFUL), (1, FEB, RUNNING), (1, FEB, FAILED)),
        *(
            (2, FEB, RUNNING),
            (2, FEB, SUCCESSFUL),
            (2, MAR, RUNNING),
            (2, MAR, SUCCESSFUL),
        ),
    ]


@pytest.mark.parametrize(
    ("orphan_batches", "retry"),
    [((3,), RetryPolicy(retries=0)), ((1, 2, 3), BRISK_RETRY)],
)
def test_entity_loads_write_concurrently_and_retry_only_to_delete_orphans(
    spark, monkeypatch, orphan_batches, retry
):
    orphans = ({"fcsc_for_id": 1, FACT_DATE: JAN, "sk_lote": n} for n in orphan_batches)
    tables = make_tables_with_register(spark, {7: 1, 8: 2}) | {
        "form_facts": make_df(spark, FORM_FACTS, *orphans)
    }
    load = create_load_on_copy(tables, entity_buckets=64, retry=retry)
    both_hold_locks = Barrier(2, timeout=120)
    original_store_facts = FormLoad.store_facts

    def store_after_barrier(*args):
        both_hold_locks.wait()
        original_store_facts(*args)

    monkeypatch.setattr(FormLoad, "store_facts", store_after_barrier)
    map_in_parallel(
        lambda entity: load.run(form_rows(spark, make_form_row(entity))), (7, 8)
    )
    assert balances(load) == [100.5] * 2
    remaining_orphans = load.warehouse.facts.read().filter("fcsc_ent_id IS NULL")
    assert_same_rows(remaining_orphans.select("sk_lote"), [(3,)])


def test_entities_are_distributed_across_loads_and_outcomes_reflect_stored_data(spark):
    tables = make_tables_with_register(
        spark, {7: 1}, *ROWS, make_form_row(entity=98, form="?")
    )
    load = create_load_on_copy(tables, entity_buckets=2, retry=BRISK_RETRY)
    load_entities_concurrently(load, tables["form_rows"], 3)
    metrics_by_entity = {
        7: (3, 1, 6, 301.5),
        8: (1, 1, 2, 100.5),
        98: (1, 1, 0, None),
        99: (1, 1, 2, 100.5),
    }
    expected = [
        (1, entity, SUCCESSFUL, *metrics)
        for entity, metrics in metrics_by_entity.items()
    ]
    assert_same_rows(get_entity_outcomes(load, tables["form_rows"]), expected)


def test_queue_and_load_distinguish_entities_sharing_a_batch(spark):
    load = create_load_on_copy(
        make_tables_with_register(spark, dict.fromkeys((7, 8, 98, 99), 500))
    )
    initial_rows = [make_form_row(7, balance="7"), make_form_row(99, balance="99")]
    other_rows = [
        make_form_row(8, balance="8"),
        make_form_row(98, balance="98"),
        make_form_row(5, form="?"),
    ]
    load.run(form_rows(spark, *initial_rows))
    with_late_row = form_rows(
        spark, *initial_rows, *other_rows, make_form_row(7, line=2)
    )
    expected = {7: OUTDATED, 99: LOADED, 8: NEW, 98: OUTDATED, 5: NOTHING_TO_LOAD}
    assert_same_rows(get_pending_load_states(load, with_late_row), expected.items())
    load.run(form_rows(spark, *other_rows))
    assert balances(load) == [7, 8, 98, 99]
    load.run(form_rows(spark, *initial_rows, *other_rows))
    assert balances(load) == [7, 8, 98, 99] and load.warehouse.facts.read().count() == 8


def test_responses_report_whether_failure_occurred_after_delete(spark):
    existing_df = make_df(
        spark, FORM_FACTS, *[{"fcsc_for_id": 1, "fcsc_ent_id": 70, FACT_DATE: JAN}] * 3
    )
    load = create_load_on_copy(
        make_form_tables(spark, *ROWS) | {"form_facts": existing_df}
    )
    responses = simulate_load_failures(load, **LOAD_PARAMS)
    assert [
        [tuple(event.values()) for event in response["steps"][1::2]]
        for response in responses
    ] == [
        [("cast", "end", 1), ("batch", "end", 1), ("delete", "error", None)],
        [
            ("cast", "end", 1),
            ("batch", "end", 0),
            ("delete", "end", 3),
            ("insert", "error", None),
        ],
        [
            ("cast", "end", 1),
            ("batch", "end", 0),
            ("delete", "end", 0),
            ("insert", "end", 2),
        ],
    ]
    assert [response["state"] for response in responses] == [False, False, True]
    assert get_logged_statuses(load) == [
        RUNNING,
        FAILED,
        RUNNING,
        FAILED,
        RUNNING,
        SUCCESSFUL,
    ]
    log_text = "\n".join(responses[2]["logs"])
    batch_id = load.warehouse.register.read().first().sk_lote
    assert all(
        detail in log_text
        for detail in ("col1, col2", "control ids t1", f"batch ids {batch_id}")
    )


def test_exhausted_retries_fail_only_the_conflicting_load(spark):
    load = create_load_on_copy(
        make_tables_with_register(spark, {7: 1}, *ROWS[:2]), retry=FAST_RETRY_POLICY
    )
    with load.warehouse.facts.writing([(JAN, 1)]), pytest.raises(WriteConflict):
        load_forms_concurrently(load, load.tables["form_rows"])
    outcomes = load.log.outcomes().select("codigo_formato", "status")
    assert_same_rows(outcomes, [("453", FAILED), ("454", SUCCESSFUL)])


def test_updates_move_facts_between_buckets_and_are_idempotent(
    spark, awkward_data, folder
):
    tables = Tables(spark, awkward_data)
    date_col = col(FACT_DATE)
    updates = {
        "facts_entity_backfill": (
            backfill_entities,
            tables["batch_register"],
            tables["entities"],
        ),
        "facts_relink_layout": (relink_layout, tables),
    }
    for name, (update, *inputs) in updates.items():
        expected = spark.createDataFrame(run_reference_sql(name, awkward_data))
        affected_date = expected.filter(
            col("sk_lote_upd") == MAINTENANCE_BATCH_ID
        ).first()[FACT_DATE]
        facts = fact_table(folder / name, entity_buckets=3)
        facts.append(tables["form_facts"].filter(date_col == affected_date))
        for batch_id in (MAINTENANCE_BATCH_ID, 1):
            update(facts, *inputs, batch_id)
        assert_same_rows(facts.read(), expected.filter(date_col == affected_date))


def test_migrated_facts_with_any_outdated_id_are_relinked(spark, tiny_data, folder):
    source_tables = Tables(spark, tiny_data)
    tables = {name: source_tables[name] for name in LAYOUT_DIMENSIONS} | {
        "form_facts": source_tables["migrated_facts"]
    }
    data_dir = write_data_dir(tables, folder)
    assert_same_rows(
        facts_relink_layout(spark, data_dir),
        run_reference_sql("facts_relink_layout", data_dir),
    )


def test_purge_deletes_exactly_the_reported_batches(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    facts = create_working_copy(tables["form_facts"])
    purged_df = purge_superseded(facts, tables["batch_register"])
    expected = lookup_join(
        tables["form_facts"], purged_df, [*FACT_PARTITION_COLUMNS, "sk_lote"], "anti"
    )
    assert_same_rows(facts.read(), expected)
    assert purge_superseded(facts, tables["batch_register"]).isEmpty()

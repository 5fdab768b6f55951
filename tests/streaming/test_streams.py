"""Tests that streaming results are unaffected by out-of-order data, replays and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tests.made_up import (
    JAN,
    NOON,
    extract_records,
    make_form_row,
    form_rows,
    make_form_tables,
    make_df,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    list_parquet_files,
    mask_new_batch_ids,
)
from tieout.plans.forms.backfill import InjectedFailure
from tieout.plans.forms.batches import PROCESS_NAME
from tieout.plans.forms.load import create_load_on_copy
from tieout.sources.schemas import BATCH_REGISTER
from tieout.sources.tables import Tables
from tieout.streaming.deliveries import Inbox, start_stream
from tieout.streaming.extracts import LandingReconciliation, distinct_records
from tieout.streaming.forms import (
    ContinuousLoad,
    current_transmissions,
    daily_intake,
    stream_form_load,
)
from tieout.streaming.parallel_run import ParallelRunReconciliation, both_sides


def make_out_of_order_batches(*dfs):
    """Split rows by hash into two micro-batches, ignoring file, submission and time boundaries."""
    buckets = [pmod(F.hash(*df.columns), 2) for df in dfs]
    return [
        [df.filter(bucket == n) for df, bucket in zip(dfs, buckets)] for n in range(2)
    ]


def ingest_with_replay(process_batch, batches):
    """Process both micro-batches and replay the last, simulating a crash before its commit."""
    first_df, last_df = batches
    for batch_df, batch_id in ((first_df, 0), (last_df, 1), (last_df, 1)):
        process_batch(batch_df, batch_id)


@pytest.mark.parametrize(
    ("declare", "table", "statement"),
    [
        (current_transmissions, "form_rows", "stream_submission_upsert"),
        (daily_intake, "form_rows", "stream_filing_monitor"),
        (distinct_records, "extract_records", "stream_extract_dedup"),
    ],
)
def test_incremental_tables_match_reference(
    spark, awkward_data, folder, declare, table, statement
):
    input_df = Tables(spark, awkward_data)[table]
    expected = run_reference_sql(statement, awkward_data)
    sink = declare(folder, input_df.schema)
    ingest_with_replay(
        sink.absorb, [batch_df for (batch_df,) in make_out_of_order_batches(input_df)]
    )
    assert_same_rows(sink.read().select(*expected.column_names), expected)


def test_small_batch_does_not_rewrite_existing_files(spark, folder):
    def make_records(*numbers):
        return extract_records(
            spark, {("oracle", 1, "f"): ["", *(f"{JAN},{n}" for n in numbers)]}
        )

    job = distinct_records(folder, make_records().schema)
    job.absorb(make_records(*range(100)), 0)
    files_before = list_parquet_files(folder)
    job.absorb(make_records(5, 100), 1)
    assert files_before < list_parquet_files(folder)
    assert (job.texts.read().count(), job.sightings.read().count()) == (101, 102)


def test_per_file_reconciliation_matches_reference(spark, awkward_data, folder):
    tables = Tables(spark, awkward_data)
    job = LandingReconciliation.declare(folder, tables["report_rows"])
    ingest_with_replay(
        job.absorb,
        [
            batch_df
            for (batch_df,) in make_out_of_order_batches(tables["extract_records"])
        ],
    )
    assert_same_rows(
        job.verdicts.read(), run_reference_sql("stream_extract_recon", awkward_data)
    )


def test_rows_reported_unmatched_still_match_late_arrivals(spark, awkward_data, folder):
    tables = Tables(spark, awkward_data)
    job = ParallelRunReconciliation.declare(folder)

    def ingest_and_report(batch_df, batch_id):
        job.absorb(batch_df, batch_id)
        job.report_unpaired()

    batches = make_out_of_order_batches(
        tables["extract_records"], tables["report_rows"]
    )
    ingest_with_replay(ingest_and_report, [both_sides(*dfs) for dfs in batches])
    assert_same_rows(
        job.read(), run_reference_sql("stream_recon_two_sided", awkward_data)
    )


def test_streaming_load_matches_batch_load(spark, awkward_data):
    facts_df = mask_new_batch_ids(stream_form_load(spark, awkward_data), awkward_data)
    assert_same_rows(facts_df, run_reference_sql("facts_after_load", awkward_data))


def test_load_resumes_from_checkpoint_and_combines_rows_across_micro_batches(
    spark, folder
):
    # Entities 7 and 99 share a batch id. Entity 99 is unlisted, so only that id identifies its facts.
    entries = [(8, PROCESS_NAME, JAN, 1, entity, "t1", 500, NOON) for entity in (7, 99)]
    tables = make_form_tables(spark) | {
        "batch_register": make_df(spark, BATCH_REGISTER, *entries)
    }
    job = ContinuousLoad(create_load_on_copy(tables), folder / "accepted")
    inbox = Inbox(folder / "inbox", tables["form_rows"].schema)

    def ingest_and_fail(batch_df, batch_id):
        job.absorb(batch_df, batch_id)
        raise InjectedFailure

    inbox.deliver(form_rows(spark, make_form_row(), make_form_row(entity=99)))
    with pytest.raises(StreamingQueryException):
        start_stream(
            inbox.stream(), ingest_and_fail, folder / "checkpoint"
        ).awaitTermination()
    inbox.deliver(form_rows(spark, make_form_row()))
    start_stream(inbox.stream(), job.absorb, folder / "checkpoint").awaitTermination()
    counts_df = (
        job.load.warehouse.facts.read().groupBy("fcsc_ent_id", "sk_lote").count()
    )
    assert_same_rows(counts_df, [(70, 500, 8), (None, 500, 2)])

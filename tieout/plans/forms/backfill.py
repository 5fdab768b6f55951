"""Resumable backfills that load multiple cut dates in order."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.operators.joins import lookup_join
from tieout.plans.calendar import collect_cut_dates
from tieout.plans.forms import SUBMISSION_KEY
from tieout.plans.forms.load import FormLoad, create_load_on_copy
from tieout.plans.forms.run_log import RunLog
from tieout.plans.forms.warehouse import Warehouse
from tieout.sizing import is_small
from tieout.sources.scratch import scratch_scope, allocate_step_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables


def backfill(
    load: FormLoad,
    df: DataFrame,
    run_id: str,
    step_starts: Sequence[date] | None = None,
) -> RunLog:
    """Run the next attempt of the backfill identified by ``run_id`` and return its log.

    Submissions marked as finished in the stored log are skipped. The rest are loaded in cut date
    order, and each step is completed and logged before the next begins. A new step starts at each
    of ``step_starts``, or at every cut date by default. Larger steps are cheaper, but lose more
    work on failure.

    A large input is first staged and partitioned by cut date, so each step reads only its own rows.
    """
    load = replace(
        load, log=replace(load.log, run_id=run_id).next_attempt(), count_facts=True
    )
    finished_df = load.log.finished()
    pending_dates = collect_cut_dates(
        lookup_join(
            df.select(*SUBMISSION_KEY).distinct(), finished_df, SUBMISSION_KEY, "anti"
        )
    )
    if not finished_df.filter(col("fecha_corte").isin(pending_dates)).isEmpty():
        df = lookup_join(df, finished_df, SUBMISSION_KEY, "anti")
    start_dates = pending_dates if step_starts is None else step_starts
    steps = [
        list(step_dates)
        for _, step_dates in groupby(
            pending_dates, lambda cut_date: sum(s <= cut_date for s in start_dates)
        )
    ]
    with scratch_scope():
        if len(steps) > 1 and not is_small(df):
            pending_df = df.filter(col("fecha_corte").isin(pending_dates))
            staging_dir = allocate_step_dir(df.sparkSession)
            df = StoredTable.copy_of(
                pending_df, staging_dir, "fecha_corte", clustered=True
            ).read()
        for step_dates in steps:
            load.run(df.filter(col("fecha_corte").isin(step_dates)))
    return load.log


class InjectedFailure(Exception):
    """Raised deliberately to simulate a failed load."""


@dataclass(frozen=True)
class InterruptedLoad(FormLoad):
    """A load for testing recovery that fails between delete and insert on cut date ``stop_on``."""

    stop_on: date | None = None

    def store_facts(
        self, insert_facts: Callable[[], None], form_transmissions: DataFrame
    ) -> None:
        if not form_transmissions.filter(col("fecha_corte") == self.stop_on).isEmpty():
            raise InjectedFailure(f"stopped before storing the facts of {self.stop_on}")
        super().store_facts(insert_facts, form_transmissions)


def simulate_restart(load: FormLoad, df: DataFrame, stop_on: date) -> RunLog:
    """Interrupt a backfill between delete and insert, then resume it from persisted state."""
    run_id = f"drill-{load.log.run_id}"
    failing_load = InterruptedLoad.into(
        load.warehouse, load.tables, load.log.process, stop_on=stop_on
    )
    with suppress(InjectedFailure):
        backfill(failing_load, df, run_id)
    resumed_load = replace(load, warehouse=Warehouse.open(load.warehouse.folder))
    return backfill(resumed_load, df, run_id)


def form_load_resume(
    spark: SparkSession, data_dir: str, stop_on: date = date(2024, 7, 31)
) -> DataFrame:
    """Return each submission's logged outcome after interrupting and resuming a backfill."""
    load = create_load_on_copy(Tables(spark, data_dir))
    return simulate_restart(load, load.tables["form_rows"], stop_on).outcomes()

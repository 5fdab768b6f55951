"""Concurrent loads into one warehouse, either one per form or one per shard of entities.

Each load registers its own transmissions and writes its own log entries. A failed load doesn't stop
the others, and its error is raised once all loads have finished.
"""

from collections import ChainMap
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tieout.operators.joins import lookup_join
from tieout.plans.facts.reports import compute_entity_totals
from tieout.plans.facts.storage import estimate_bucket_count, entity_bucket
from tieout.plans.forms import ENTITY_KEY
from tieout.plans.forms.layout import with_entity_id
from tieout.plans.forms.load import FormLoad, create_load_on_copy
from tieout.plans.forms.load_queue import summarize_stored_facts
from tieout.session import map_in_parallel
from tieout.sources.claims import RetryPolicy
from tieout.sources.scratch import materialize, scratch_scope, allocate_step_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables

# Loads that start together contend for the register lock, and each holds it for seconds. This
# policy has the same total timeout as the default, with a shorter retry interval.
BRISK_RETRY = RetryPolicy(retries=1800, pause=0.5)


def load_forms_concurrently(load: FormLoad, rows: DataFrame) -> None:
    """Run one load per form. Forms never share a partition of the fact table."""
    forms = [form for (form,) in rows.select("codigo_formato").distinct().collect()]
    map_in_parallel(
        lambda form: load.run(rows.filter(col("codigo_formato") == form)), forms
    )


def load_entities_concurrently(load: FormLoad, rows: DataFrame, n_loads: int) -> None:
    """Shard entities across concurrent loads that write to different buckets of the fact table.

    The last load handles entities that are unlisted or have ids in several buckets. It is the only
    load that waits for the others to write first. Each load reads its rows several times, so the
    shards are computed once and materialized.
    """
    if n_loads < 2:
        raise ValueError("entities can only be dealt among two or more loads")
    bucket = entity_bucket("ent_id", load.warehouse.entity_buckets)
    last_shard = n_loads - 1
    shard = when(col("ent_id").isNull(), last_shard).otherwise(bucket % last_shard)
    load_no = when(F.min(shard) == F.max(shard), F.min(shard)).otherwise(last_shard)
    done_events = [Event() for _ in range(n_loads)]

    def load_shard(shard_id: int) -> None:
        shard_load = (
            load
            if shard_id < last_shard
            else _DeferredLoad(**vars(load), others=tuple(done_events[:last_shard]))
        )
        try:
            shard_load.run(shards.read([(shard_id,)]).drop("load_no"))
        finally:
            done_events[shard_id].set()

    with scratch_scope():
        entities = with_entity_id(
            rows.select(*ENTITY_KEY).distinct(), load.tables["entities"]
        )
        assignments = materialize(
            entities.groupBy(*ENTITY_KEY).agg(load_no.alias("load_no"))
        )
        assigned_rows = lookup_join(rows, assignments, ENTITY_KEY, "inner")
        shards_dir = allocate_step_dir(rows.sparkSession)
        shards = StoredTable.copy_of(
            assigned_rows, shards_dir, "load_no", clustered=True
        )
        map_in_parallel(load_shard, range(n_loads), at_once=n_loads)


@dataclass(frozen=True)
class _DeferredLoad(FormLoad):
    """A load that waits for the other loads to finish before locking any fact partitions."""

    others: tuple[Event, ...] = ()

    def remove_facts(self, delete_keys: DataFrame, locks: ExitStack) -> int:
        for done_event in self.others:
            done_event.wait()
        return super().remove_facts(delete_keys, locks)


def get_entity_outcomes(load: FormLoad, rows: DataFrame) -> DataFrame:
    """Summarize each entity's latest status, submissions, new batches and stored facts."""
    last_status = F.max(struct("logged_at", "status"))["status"].alias("status")
    statuses = load.log.entries().groupBy(*ENTITY_KEY).agg(last_status)
    new_batches = load.warehouse.register.read().exceptAll(
        load.tables["batch_register"]
    )
    registered = new_batches.groupBy(*ENTITY_KEY).agg(count("*").alias("n_registered"))
    stored = summarize_stored_facts(
        rows, ChainMap(load.warehouse.tables(), load.tables)
    )
    totals = stored.groupBy(*ENTITY_KEY).agg(
        count("*").alias("n_submissions"),
        F.sum("n_stored").alias("n_facts"),
        F.sum("total").alias("total"),
    )
    joined = lookup_join(
        lookup_join(totals, statuses, ENTITY_KEY), registered, ENTITY_KEY
    ).fillna(0, "n_registered")
    return joined.select(
        *ENTITY_KEY, "status", "n_submissions", "n_registered", "n_facts", "total"
    )


def form_load_concurrent(
    spark: SparkSession, data_dir: str, retry: RetryPolicy = BRISK_RETRY
) -> DataFrame:
    """Load all forms concurrently and return the fact table's totals per date and entity."""
    load = create_load_on_copy(Tables(spark, data_dir), retry=retry)
    load_forms_concurrently(load, load.tables["form_rows"])
    return compute_entity_totals(load.warehouse.facts.read())


def form_load_entities_parallel(
    spark: SparkSession,
    data_dir: str,
    n_loads: int = 4,
    retry: RetryPolicy = BRISK_RETRY,
) -> DataFrame:
    """Load shards of entities concurrently and return each entity's outcome."""
    tables = Tables(spark, data_dir)
    load = create_load_on_copy(
        tables,
        max(n_loads - 1, estimate_bucket_count(tables["form_facts"])),
        retry=retry,
    )
    load_entities_concurrently(load, tables["form_rows"], n_loads)
    return get_entity_outcomes(load, tables["form_rows"])

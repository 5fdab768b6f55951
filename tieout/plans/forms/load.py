"""Form load: replace each submission's stored facts with facts built from its rows."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from tieout.operators.joins import lookup_join
from tieout.operators.parsing import with_columns_evaluated_once
from tieout.operators.unpivot import value_columns
from tieout.plans.facts.changes import (
    STORED_SUBMISSION_KEY,
    delete_facts,
    join_all_form_versions,
)
from tieout.plans.facts.storage import entity_bucket
from tieout.plans.forms import FORM_TRANSMISSION_KEY, SUBMISSION_KEY
from tieout.plans.forms.arranging import repartition_for_write
from tieout.plans.forms.balance import count_expected_facts
from tieout.plans.forms.batches import (
    PROCESS_NAME,
    count_registered,
    register_transmissions,
)
from tieout.plans.forms.layout import with_entity_id
from tieout.plans.forms.run_log import RUNNING, SUCCESSFUL, RunLog
from tieout.plans.forms.steps import (
    BATCH,
    CAST,
    DELETE,
    INSERT,
    StepLogger,
    format_distinct_values,
)
from tieout.plans.forms.typed_facts import build_typed_facts
from tieout.plans.forms.warehouse import Warehouse
from tieout.session import map_in_parallel, meanwhile, run_in_parallel
from tieout.sizing import cluster_by
from tieout.sources.claims import RetryPolicy
from tieout.sources.scratch import materialize, scratch_scope, create_work_dir
from tieout.sources.stored_table import Partition
from tieout.sources.tables import Tables

# Severity code assigned to newly loaded facts.
SEVERITY = 1

_STORED_KEY = (*STORED_SUBMISSION_KEY, "orphan_batch")
# Each task writes one file per bucket in its rows. Above this many buckets, repartition first.
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class FormLoad:
    """Loads wide form rows into a warehouse, using the entities and form layout in ``tables``.

    A load deletes its submissions' existing facts and appends the new ones, so a first-time load
    rewrites nothing. It is safe to rerun after an interruption at any point, because the delete
    also removes anything the interrupted attempt appended. ``count_facts`` logs each submission's
    fact count at the cost of a second pass over the rows. ``steps`` is notified when each step
    starts and ends.

    New facts are computed and staged while the delete runs. This limits the window in which a
    submission has no facts, and other loads are blocked, to roughly the time needed to move files.

    Facts loaded while their entity was unlisted have no entity id. These *orphans* are identified
    by batch id, unless the register assigns that id to several entities. In that case ownership is
    ambiguous, and each new fact only replaces an identical stored fact.
    """

    warehouse: Warehouse
    tables: Mapping[str, DataFrame]
    log: RunLog
    retry: RetryPolicy = RetryPolicy()
    count_facts: bool = False
    steps: StepLogger = StepLogger()

    @classmethod
    def into(
        cls,
        warehouse: Warehouse,
        tables: Mapping[str, DataFrame],
        process: str = PROCESS_NAME,
        **options,
    ) -> Self:
        """Create a load with a new run id that registers batches and logs as ``process``."""
        return cls(warehouse, tables, RunLog(warehouse.log, process), **options)

    def run(self, rows: DataFrame) -> None:
        """Load every submission in ``rows``, which must contain all rows of each submission."""
        with scratch_scope():
            transmissions = materialize(rows.select(*FORM_TRANSMISSION_KEY).distinct())
            with self.log.recording_failure(transmissions):
                with self.steps.step(CAST) as step:
                    self.accept_rows(rows)
                    step.note(lambda: f"value columns {', '.join(value_columns(rows))}")
                    step.count(rows.count)
                transmissions = self._identified(transmissions)
            with meanwhile(
                lambda: self._with_fact_counts(rows, transmissions)
            ) as counts_future:
                with self.log.recording_failure(transmissions):
                    self._replace(rows, transmissions)
            self.log.record(counts_future.result(), SUCCESSFUL)

    def accept_rows(self, rows: DataFrame) -> None:
        """Run the cast step: validate that the rows have at least one value column."""
        if not value_columns(rows):
            raise ValueError("the rows have no value columns")

    def remove_facts(self, delete_keys: DataFrame, locks: ExitStack) -> int:
        """Run the delete step, leaving the lock on the insert's partitions held in ``locks``."""
        facts = self.warehouse.facts
        unambiguous_keys = delete_keys.filter("is_certain").select(*_STORED_KEY)
        candidates = facts.partition_sums(
            delete_keys.selectExpr("*", "int(receives) AS n"), "n"
        )
        target_partitions = {
            partition for partition, n_keys in candidates.items() if n_keys
        }
        locks.enter_context(
            self.retry.holding(lambda: facts.writing(target_partitions))
        )
        n_deleted = delete_facts(
            facts, unambiguous_keys, target_partitions, _with_orphan_batch
        )
        orphan_partitions = candidates.keys() - target_partitions
        return n_deleted + (
            self._remove_orphans(unambiguous_keys, orphan_partitions)
            if orphan_partitions
            else 0
        )

    def store_facts(
        self, append_fn: Callable[[], None], transmissions: DataFrame
    ) -> None:
        """Run the insert step: call ``append_fn`` to append new facts for these transmissions."""
        append_fn()

    def _identified(self, transmissions: DataFrame) -> DataFrame:
        """Run the batch step: add ``sk_lote`` and every matching ``ent_id`` to transmissions."""
        register = self.warehouse.register
        process = self.log.process
        with self.steps.step(BATCH) as step:
            step.note(
                lambda: f"control ids {format_distinct_values(transmissions, 'cidt')}"
            )
            step.count_growth(
                lambda: count_registered(register, transmissions, process)
            )
            max_inherited_id = self.warehouse.highest_inherited_id
            batched = register_transmissions(
                register, transmissions, process, max_inherited_id, self.retry
            )
            identified = materialize(with_entity_id(batched, self.tables["entities"]))
            step.note(
                lambda: f"batch ids {format_distinct_values(identified, 'sk_lote')}"
            )
        return identified

    def _with_fact_counts(self, rows: DataFrame, transmissions: DataFrame) -> DataFrame:
        if not self.count_facts:
            return transmissions
        counts = materialize(
            count_expected_facts(rows, self.tables).select(*SUBMISSION_KEY, "n_facts")
        )
        return lookup_join(transmissions, counts, SUBMISSION_KEY).fillna(0, "n_facts")

    def _replace(self, rows: DataFrame, transmissions: DataFrame) -> None:
        facts = self.warehouse.facts
        is_ambiguous = col("batch_is_shared") & col("ent_id").isNull()
        ambiguous = transmissions.filter(is_ambiguous)
        with ExitStack() as stack:
            with self.steps.step(DELETE) as step:
                # Plan the new facts first so that a schema error fails before anything is deleted.
                _, new_facts, delete_keys, all_unambiguous = run_in_parallel(
                    lambda: self.log.record(transmissions, RUNNING),
                    lambda: self._new_facts(rows, transmissions.filter(~is_ambiguous)),
                    lambda: self._keys_of_old_facts(transmissions),
                    ambiguous.isEmpty,
                )
                append_fns = [
                    stack.enter_context(
                        facts.prepared_append(new_facts, clustered=True)
                    )
                ]
                if not all_unambiguous:
                    staged_future = stack.enter_context(
                        meanwhile(lambda: self._set_aside(rows, ambiguous))
                    )
                    append_fns.append(
                        lambda: self._add_unless_stored(
                            staged_future.result(), delete_keys
                        )
                    )
                n_deleted = self.remove_facts(delete_keys, stack)
                step.count(lambda: n_deleted)
            with self.steps.step(INSERT) as step:
                target_keys = delete_keys.filter("receives")
                step.count_growth(
                    lambda: facts.read(facts.partitions_of(target_keys)).count()
                )
                map_in_parallel(
                    lambda append_fn: self.store_facts(append_fn, transmissions),
                    append_fns,
                )

    def _new_facts(self, rows: DataFrame, transmissions: DataFrame) -> DataFrame:
        """Build the new facts, repartitioning before the unpivot to avoid shuffling facts."""
        partitioned = repartition_for_write(rows, transmissions)
        if self.warehouse.entity_buckets > _BUCKETS_PER_TASK:
            bucket = entity_bucket("ent_id", self.warehouse.entity_buckets)
            partition_columns = ["fecha_corte", "codigo_formato", "bucket"]
            partitioned = cluster_by(
                partitioned.withColumn("bucket", bucket), partition_columns
            )
            partitioned = partitioned.sortWithinPartitions(*partition_columns)
        defaults = {"sk_lote_upd": lit(None), "cod_severidad": lit(SEVERITY)}
        # Presorting makes the writer's own sort cheap. The optimizer would eliminate a sort
        # before joins, but ``with_columns_evaluated_once`` acts as an optimization barrier.
        return build_typed_facts(
            with_columns_evaluated_once(partitioned, **defaults),
            self.tables,
            "sk_lote",
            *defaults,
        )

    def _keys_of_old_facts(self, transmissions: DataFrame) -> DataFrame:
        """Return every ``_STORED_KEY`` that may match existing facts of the transmissions.

        ``is_certain`` marks keys whose facts all belong to these transmissions, and ``receives``
        marks keys that may get new facts. Keys may be duplicated. There are several per
        transmission, so they are recomputed on each use rather than materialized.
        """
        keys = join_all_form_versions(transmissions, self.tables["form_versions"])
        with_and_without_id = explode(array("ent_id", lit(None)))
        keys = _with_orphan_batch(keys.withColumn("fcsc_ent_id", with_and_without_id))
        return keys.selectExpr(
            *_STORED_KEY,
            "fcsc_ent_id IS NOT NULL OR NOT batch_is_shared AS is_certain",
            "fcsc_ent_id <=> ent_id AS receives",
        )

    def _remove_orphans(self, keys: DataFrame, partitions: set[Partition]) -> int:
        """Delete orphans. All entities share their bucket, so lock it only to scan and delete."""
        facts = self.warehouse.facts
        with self.retry.holding(lambda: facts.reading(partitions)):
            orphans = _with_orphan_batch(facts.read(partitions))
            matched = lookup_join(orphans, keys, _STORED_KEY, "semi", nulls_match=True)
            affected_partitions = facts.partitions_of(matched)
        if not affected_partitions:
            return 0
        with self.retry.holding(lambda: facts.writing(affected_partitions)):
            return delete_facts(facts, keys, affected_partitions, _with_orphan_batch)

    def _set_aside(self, rows: DataFrame, ambiguous: DataFrame) -> DataFrame:
        """Stage new facts for transmissions whose existing facts have ambiguous ownership."""
        # Materialize this small set so Spark knows its size before shuffling all rows for the join.
        ambiguous = materialize(ambiguous)
        ambiguous_rows = materialize(
            lookup_join(rows, ambiguous.select(*SUBMISSION_KEY), SUBMISSION_KEY, "semi")
        )
        typed_columns = (
            col(column.name).cast(column.dataType)
            for column in self.warehouse.facts.schema
        )
        return materialize(
            self._new_facts(ambiguous_rows, ambiguous).select(*typed_columns)
        )

    def _add_unless_stored(self, new_facts: DataFrame, delete_keys: DataFrame) -> None:
        """Append only missing facts, an idempotent equivalent of replacing identical ones."""
        facts = self.warehouse.facts
        keys = delete_keys.filter("receives AND NOT is_certain")
        stored = _with_orphan_batch(facts.read(facts.partitions_of(keys)))
        orphans = stored.filter(col("fcsc_ent_id").isNull())
        shared_orphans = lookup_join(
            orphans, keys, _STORED_KEY, "semi", nulls_match=True
        )
        facts.append(new_facts.exceptAll(shared_orphans.select(*new_facts.columns)))


def _with_orphan_batch(facts: DataFrame) -> DataFrame:
    return facts.withColumn(
        "orphan_batch", when(col("fcsc_ent_id").isNull(), col("sk_lote"))
    )


def create_load_on_copy(
    tables: Mapping[str, DataFrame], entity_buckets: int | None = None, **options
) -> FormLoad:
    """Create a load into a new warehouse seeded with copies of the facts and batch register."""
    facts = tables["form_facts"]
    register = tables["batch_register"]
    warehouse_dir = create_work_dir(facts.sparkSession, "warehouse")
    warehouse = Warehouse.create(warehouse_dir, facts, register, entity_buckets)
    return FormLoad.into(warehouse, tables, **options)


def form_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all incoming submissions and return the full fact table."""
    load = create_load_on_copy(Tables(spark, data_dir))
    load.run(load.tables["form_rows"])
    return load.warehouse.facts.read()

"""Delete and update stored facts, rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tieout.functions.logic import all_of
from tieout.operators.joins import lookup_join
from tieout.plans.facts import FACT_DATE, FACT_PARTITION_COLUMNS
from tieout.plans.facts.storage import create_working_copy
from tieout.plans.forms import ENTITY_KEY, SUBMISSION_KEY
from tieout.plans.forms.batches import filter_form_load_entries
from tieout.plans.forms.layout import with_entity_id
from tieout.sizing import get_rows_per_task
from tieout.sources.scratch import materialize, scratch_scope
from tieout.sources.stored_table import Partition, StoredTable
from tieout.sources.tables import Tables

# Keys that identify a submission and a batch in the fact table.
STORED_SUBMISSION_KEY = (*FACT_PARTITION_COLUMNS, "fcsc_ent_id")
STORED_BATCH_KEY = ("sk_lote", FACT_DATE)

# Batch id that the predefined queries record on the facts they update.
MAINTENANCE_BATCH_ID = 1743500000


def join_all_form_versions(
    submissions: DataFrame, versions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each submission to the fact partition of every version of its form, valid or not."""
    version_lookup = versions.select(
        col("for_codigo").alias("codigo_formato"), col("for_id").alias("fcsc_for_id")
    )
    with_versions = lookup_join(submissions, version_lookup, ["codigo_formato"], how)
    return with_versions.withColumn(FACT_DATE, col("fecha_corte"))


def get_stored_submission_keys(
    form_rows: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``STORED_SUBMISSION_KEY`` values for earlier loads of the rows' submissions."""
    submissions = with_entity_id(
        form_rows.select(*SUBMISSION_KEY).distinct(), tables["entities"], "inner"
    )
    with_versions = join_all_form_versions(submissions, tables["form_versions"])
    return with_versions.select(
        *FACT_PARTITION_COLUMNS, col("ent_id").alias("fcsc_ent_id")
    )


def delete_facts(
    facts: StoredTable,
    delete_keys: DataFrame,
    partitions: Collection[Partition] | None = None,
    add_key_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Delete facts that match a ``delete_keys`` row on all its columns and return their count.

    ``partitions`` limits the scan, and ``add_key_columns`` derives key columns that aren't stored.
    The caller must hold the ``facts.writing`` lock.
    """
    with scratch_scope():
        groups = materialize(
            _flag_groups_for_deletion(
                add_key_columns(facts.read(partitions)), delete_keys
            )
        )
        deletes_by_partition = facts.partition_sums(groups.filter("goes"), "n_facts")
        if deletes_by_partition:
            facts.rewrite(
                deletes_by_partition,
                _get_retained_facts(
                    add_key_columns(facts.read(deletes_by_partition)), groups
                ),
            )
    return sum(deletes_by_partition.values())


def _flag_groups_for_deletion(
    stored_facts: DataFrame, delete_keys: DataFrame
) -> DataFrame:
    """Count facts per key and submission as ``n_facts``, flagging groups to delete in ``goes``."""
    key_columns = delete_keys.columns
    if partition_columns := [
        name for name in FACT_PARTITION_COLUMNS if name in key_columns
    ]:
        existing_partitions = broadcast(
            stored_facts.select(*partition_columns).distinct()
        )
        delete_keys = lookup_join(
            delete_keys,
            existing_partitions,
            partition_columns,
            "semi",
            nulls_match=True,
        )
    group_columns = dict.fromkeys([*key_columns, *STORED_SUBMISSION_KEY])
    group_counts = stored_facts.groupBy(*group_columns).agg(count("*").alias("n_facts"))
    is_delete_key = col("n_facts").isNull()
    return (
        group_counts.unionByName(delete_keys, allowMissingColumns=True)
        .withColumn(
            "goes", bool_or(is_delete_key).over(Window.partitionBy(*key_columns))
        )
        .filter(~is_delete_key)
    )


def _get_retained_facts(stored_facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Anti-join the deleted groups or semi-join the retained groups, whichever set is smaller.

    A single reload deletes few groups and a full reload retains few, so neither shuffles the facts
    to filter them. The broadcast decision uses the row count because the keys are far smaller on
    disk than in memory.
    """
    should_delete = col("goes")
    n_deleted, n_retained = groups.agg(
        count_if(should_delete), count_if(~should_delete)
    ).first()
    group_filter, how = (
        (should_delete, "anti") if n_deleted <= n_retained else (~should_delete, "semi")
    )
    keys = groups.filter(group_filter).drop("n_facts", "goes")
    can_broadcast = min(n_deleted, n_retained) <= get_rows_per_task(
        stored_facts.sparkSession
    )
    keys = keys.hint("broadcast" if can_broadcast else "merge")
    return lookup_join(stored_facts, keys, keys.columns, how, nulls_match=True)


def delete_submissions(
    facts: StoredTable, form_rows: DataFrame, tables: Mapping[str, DataFrame]
) -> None:
    """Delete the facts of the rows' submissions, except those with a null or unknown entity."""
    delete_keys = materialize(get_stored_submission_keys(form_rows, tables))
    partitions = facts.partitions_of(delete_keys)
    with facts.writing(partitions):
        delete_facts(facts, delete_keys, partitions)


def get_batch_owners(register: DataFrame) -> DataFrame:
    """Return the entity and latest run time per batch id and cut date with exactly one entity."""
    has_single_entity = all_of(F.min(name) == F.max(name) for name in ENTITY_KEY)
    return (
        filter_form_load_entries(register)
        .groupBy("sk_lote", col("fecha_corte").alias(FACT_DATE))
        .agg(
            *(F.min(name).alias(name) for name in ENTITY_KEY),
            F.max("fecha_ejecucion").alias("run_at"),
            has_single_entity.alias("single"),
        )
        .filter("single")
        .drop("single")
    )


def backfill_entities(
    facts: StoredTable, register: DataFrame, entities: DataFrame, batch_id: int
) -> None:
    """Backfill null entity ids from the batch's owner if it has exactly one ``entities`` row."""
    entity_lookup = materialize(
        with_entity_id(get_batch_owners(register), entities, "inner")
        .groupBy(*STORED_BATCH_KEY)
        .agg(F.min("ent_id").alias("ent_id"), count("*").alias("listings"))
        .filter(col("listings") == 1)
    )
    is_missing_entity = col("fcsc_ent_id").isNull()
    with facts.writing():
        batches = (
            facts.read()
            .filter(is_missing_entity)
            .select(*FACT_PARTITION_COLUMNS, "sk_lote")
            .distinct()
        )
        old_and_new_ids = explode(array(lit(None), "ent_id"))
        batch_updates = lookup_join(batches, entity_lookup, STORED_BATCH_KEY, "inner")
        affected_partitions = facts.partitions_of(
            batch_updates.withColumn("fcsc_ent_id", old_and_new_ids)
        )
        current_facts = facts.read(affected_partitions)
        update_batch_id = when(col("ent_id").isNotNull(), batch_id).otherwise(
            col("sk_lote_upd")
        )
        backfill_rows = lookup_join(
            current_facts.filter(is_missing_entity), entity_lookup, STORED_BATCH_KEY
        )
        backfill_rows = backfill_rows.withColumns(
            {"fcsc_ent_id": col("ent_id"), "sk_lote_upd": update_batch_id}
        )
        facts.rewrite(
            affected_partitions,
            current_facts.filter(~is_missing_entity).union(
                backfill_rows.select(*current_facts.columns)
            ),
        )


def find_superseded_batches(facts: DataFrame, register: DataFrame) -> DataFrame:
    """Find stored batches superseded by a later one for the same form version, date and entity."""
    submission_key = (*FACT_PARTITION_COLUMNS, *ENTITY_KEY)
    batch_counts = facts.groupBy(*FACT_PARTITION_COLUMNS, "sk_lote").agg(
        count("*").alias("n_removed")
    )
    with_owners = lookup_join(
        batch_counts, get_batch_owners(register), STORED_BATCH_KEY, "inner"
    )
    latest_batch_id = F.max(struct("run_at", "sk_lote"))["sk_lote"].alias("kept_lote")
    return (
        lookup_join(
            with_owners,
            with_owners.groupBy(*submission_key).agg(latest_batch_id),
            submission_key,
            "inner",
        )
        .filter(col("sk_lote") != col("kept_lote"))
        .select(
            "fcsc_for_id", FACT_DATE, "sk_lote", *ENTITY_KEY, "kept_lote", "n_removed"
        )
    )


def purge_superseded(facts: StoredTable, register: DataFrame) -> DataFrame:
    """Delete the facts of the batches from ``find_superseded_batches`` and return those batches."""
    with facts.writing():
        superseded_batches = materialize(
            find_superseded_batches(facts.read(), register)
        )
        delete_facts(
            facts, superseded_batches.select(*FACT_PARTITION_COLUMNS, "sk_lote")
        )
    return superseded_batches


def form_facts_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the fact table without the facts that pending submissions will replace."""
    tables = Tables(spark, data_dir)
    facts = create_working_copy(tables["form_facts"])
    delete_submissions(facts, tables["form_rows"], tables)
    return facts.read()


def facts_entity_backfill(
    spark: SparkSession, data_dir: str, batch_id: int = MAINTENANCE_BATCH_ID
) -> DataFrame:
    """Return a copy of the fact table with the ids of late-arriving entities backfilled."""
    tables = Tables(spark, data_dir)
    facts = create_working_copy(tables["form_facts"])
    backfill_entities(facts, tables["batch_register"], tables["entities"], batch_id)
    return facts.read()


def facts_purge_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge superseded batches from a copy of the fact table and return the purged batches."""
    tables = Tables(spark, data_dir)
    return purge_superseded(
        create_working_copy(tables["form_facts"]), tables["batch_register"]
    )

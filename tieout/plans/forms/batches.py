"""The batch register, which assigns each transmission one id across all its forms and reloads."""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from tieout.functions.logic import any_of
from tieout.operators.joins import lookup_join, prefilter_by_keys
from tieout.operators.ranking import assign_unique_ids
from tieout.parameters import local_now
from tieout.plans.forms import ENTITY_KEY, TRANSMISSION_KEY
from tieout.sources.claims import RetryPolicy
from tieout.sources.locations import Location
from tieout.sources.schemas import BATCH_REGISTER
from tieout.sources.scratch import materialize, create_work_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables

# The form load's process number and name in the register.
PROCESS_NUMBER = 8
PROCESS_NAME = "carga_formato"

# Ids at or above this value are external placeholders, and incrementing from them would overflow.
_PLACEHOLDER_IDS = 2**62
# Sidecar file caching the register's max id, with a hash of the file listing at the time.
_MAX_ID_FILE = "_highest_id.json"


def register_table(location: Location) -> StoredTable:
    """Declare the batch register at ``location``, partitioned by cut date."""
    return StoredTable.declare(location, BATCH_REGISTER, "fecha_corte")


def get_max_batch_id(df: DataFrame, *columns: str) -> int:
    """Return the largest non-placeholder id in the given columns, or 0 if there is none."""
    ids = (when(col(name) < _PLACEHOLDER_IDS, col(name)) for name in columns)
    return df.agg(F.max(greatest(lit(0), *ids))).first()[0] or 0


def filter_form_load_entries(
    register_df: DataFrame, process: str | None = None
) -> DataFrame:
    """Return the form load's register entries, optionally filtered by process name."""
    entries_df = register_df.filter(col("n_proceso") == PROCESS_NUMBER)
    return (
        entries_df if process is None else entries_df.filter(col("proceso") == process)
    )


def with_batch_id(
    df: DataFrame,
    register_df: DataFrame,
    process: str = PROCESS_NAME,
    name: str = "sk_lote",
) -> DataFrame:
    """Add the smallest batch id registered for each row's transmission; null if there is none."""
    entries_df = prefilter_by_keys(
        filter_form_load_entries(register_df, process), df, TRANSMISSION_KEY
    )
    ids_df = entries_df.groupBy(*TRANSMISSION_KEY).agg(F.min("sk_lote").alias(name))
    return lookup_join(df, ids_df, TRANSMISSION_KEY, nulls_match=True)


def with_shared_batch_flag(df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Add ``batch_is_shared``: whether the batch id and date are registered to multiple entities."""
    batch_key = ("fecha_corte", "sk_lote")
    is_shared = any_of(F.min(name) != F.max(name) for name in ENTITY_KEY).alias(
        "batch_is_shared"
    )
    entries_df = prefilter_by_keys(filter_form_load_entries(register_df), df, batch_key)
    # Materialize so that this side is known to be small before the join shuffles the whole input.
    shared_df = materialize(
        entries_df.groupBy(*batch_key).agg(is_shared).filter("batch_is_shared")
    )
    return lookup_join(df, shared_df, batch_key).fillna(False, "batch_is_shared")


def register_transmissions(
    register: StoredTable,
    df: DataFrame,
    process: str = PROCESS_NAME,
    high_water_mark: int = 0,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Register every transmission without an id, then add ``sk_lote`` and ``batch_is_shared``.

    New ids exceed both the register's max id and ``high_water_mark``. They are assigned under the
    write lock, after rechecking the register, so that nothing is registered twice.

    ``df`` should have few rows per transmission (e.g. one per form), because all rows of a
    transmission are shuffled to the same task.
    """
    partitions = register.partitions_of(df)

    def find_unregistered() -> DataFrame:
        combined_df = _union_with_register(
            df.select(*TRANSMISSION_KEY), register.read(partitions), process
        )
        transmissions_df = combined_df.groupBy(*TRANSMISSION_KEY).agg(
            F.min("sk_lote").alias("sk_lote"), bool_or("_asked").alias("_asked")
        )
        return transmissions_df.filter("_asked AND sk_lote IS NULL").drop("_asked")

    def register_new() -> None:
        with register.writing():
            last_id = max(_get_max_registered_id(register), high_water_mark)
            entry_columns = {
                "n_proceso": lit(PROCESS_NUMBER),
                "proceso": lit(process),
                "sk_lote": col("serial") + last_id,
                "fecha_ejecucion": lit(local_now().isoformat()),
            }
            numbered_df = assign_unique_ids(
                find_unregistered(), TRANSMISSION_KEY, "serial"
            )
            register.append(numbered_df.withColumns(entry_columns))
            max_id = max(
                get_max_batch_id(register.read(partitions), "sk_lote"), last_id
            )
            (register.folder / _MAX_ID_FILE).write_json(
                [max_id, _hash_file_listing(register)]
            )

    if not find_unregistered().isEmpty():
        retry_policy.run(register_new)
    entries_df = register.read(partitions)
    min_batch_id = F.min("sk_lote").over(Window.partitionBy(*TRANSMISSION_KEY))
    batched_df = _union_with_register(df, entries_df, process).withColumn(
        "sk_lote", min_batch_id
    )
    return with_shared_batch_flag(
        batched_df.filter("_asked").drop("_asked"), entries_df
    )


def _union_with_register(
    df: DataFrame, register_df: DataFrame, process: str
) -> DataFrame:
    """Union the rows, flagged ``_asked``, with the register's ids to match them in one shuffle."""
    entries_df = prefilter_by_keys(
        filter_form_load_entries(register_df, process), df, TRANSMISSION_KEY
    )
    ids_df = entries_df.select(*TRANSMISSION_KEY, "sk_lote", lit(False).alias("_asked"))
    return df.withColumn("_asked", lit(True)).unionByName(
        ids_df, allowMissingColumns=True
    )


def count_registered(
    register: StoredTable, df: DataFrame, process: str = PROCESS_NAME
) -> int:
    """Count the distinct transmissions in ``df`` that have a batch id."""
    entries_df = register.read(register.partitions_of(df))
    transmissions_df = with_batch_id(
        df.select(*TRANSMISSION_KEY).distinct(), entries_df, process
    )
    return transmissions_df.dropna(subset="sk_lote").count()


def _get_max_registered_id(register: StoredTable) -> int:
    """Return the cached max id, scanning the register only if the cache is missing or stale."""
    cached_max_id, cached_hash = (register.folder / _MAX_ID_FILE).read_json() or (
        None,
        None,
    )
    is_cache_valid = cached_hash is not None and cached_hash == _hash_file_listing(
        register
    )
    return (
        cached_max_id
        if is_cache_valid
        else get_max_batch_id(register.read(), "sk_lote")
    )


def _hash_file_listing(register: StoredTable) -> str:
    return hashlib.sha256(
        repr(sorted(register.folder.matching("*=*/*"))).encode()
    ).hexdigest()


def assign_batches(register: StoredTable, df: DataFrame) -> DataFrame:
    """Register the transmissions in ``df`` and return each with its previous and current batch id."""
    transmissions_df = df.select(*TRANSMISSION_KEY).distinct()
    snapshot_df = with_batch_id(
        transmissions_df, register.read(), name="registered_lote"
    )
    snapshot_df = materialize(
        snapshot_df.withColumn("is_new", col("registered_lote").isNull())
    )
    return register_transmissions(register, snapshot_df).drop("batch_is_shared")


def batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a batch id for every pending transmission, registering a new one where needed."""
    tables = Tables(spark, data_dir)
    register = register_table(create_work_dir(spark, "batches") / "batch_register")
    register.create(tables["batch_register"])
    return assign_batches(register, tables["form_rows"])

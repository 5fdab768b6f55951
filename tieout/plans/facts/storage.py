"""Partition layout of the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tieout.plans.facts import FACT_PARTITION_COLUMNS
from tieout.sizing import input_bytes
from tieout.sources.locations import Location
from tieout.sources.schemas import FORM_FACTS
from tieout.sources.scratch import create_work_dir
from tieout.sources.stored_table import StoredTable

_BYTES_PER_BUCKET = 100 * 2**30
_MAX_BUCKETS = 64


def fact_table(location: Location, entity_buckets: int = 1) -> StoredTable:
    """Declare the fact table at ``location``, partitioned by cut date and form version.

    With multiple buckets, each partition is subpartitioned by entity, so that reloading one
    submission rewrites only a fraction of its month.
    """
    if entity_buckets == 1:
        return StoredTable.declare(location, FORM_FACTS, *FACT_PARTITION_COLUMNS)
    bucket = entity_bucket("fcsc_ent_id", entity_buckets)
    return StoredTable.declare(
        location, FORM_FACTS, *FACT_PARTITION_COLUMNS, entity_bucket=bucket
    )


def entity_bucket(id_column: str, n_buckets: int) -> Column:
    """Return the hash bucket for the entity id in ``id_column``.

    Facts with a null entity id can belong to any load, so they get an extra, dedicated bucket
    when ``n_buckets`` is greater than 1.
    """
    hash_bucket = pmod(xxhash64(col(id_column).cast("bigint")), lit(n_buckets))
    return when(col(id_column).isNull() & lit(n_buckets > 1), n_buckets).otherwise(
        hash_bucket
    )


def estimate_bucket_count(facts: DataFrame) -> int:
    """Estimate the number of entity buckets from the input size."""
    return min(input_bytes(facts) // _BYTES_PER_BUCKET + 1, _MAX_BUCKETS)


def create_working_copy(facts: DataFrame) -> StoredTable:
    """Copy the facts to a separate table in a new work directory."""
    table = fact_table(
        create_work_dir(facts.sparkSession, "facts") / "form_facts",
        estimate_bucket_count(facts),
    )
    table.create(facts)
    return table

"""A persisted aggregate table, updated incrementally after each delivery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tieout.sources.locations import Location
from tieout.sources.scratch import materialize
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import create_empty_df

Transform = Callable[[DataFrame], DataFrame]


def create_delivery_table(
    folder: Location, schema: StructType, *partition_by: str
) -> StoredTable:
    """Create a table sub-partitioned by delivery, so a replayed delivery overwrites its rows."""
    fields = [*schema, StructField("delivery", LongType())]
    return StoredTable(folder, StructType(fields), (*partition_by, "delivery"))


def write_delivery(table: StoredTable, rows: DataFrame, delivery_id: int) -> None:
    """Write a delivery's rows to a table built by ``create_delivery_table``."""
    table.replace_partitions(rows.withColumn("delivery", lit(delivery_id)))


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """Aggregates each delivery with ``summarise`` and merges the partials with ``combine``.

    Partial aggregates are persisted, and each delivery upserts by recomputing affected partitions
    from them. Results are independent of delivery order and batching; late data is never dropped.
    """

    partials: StoredTable
    current: StoredTable
    summarise: Transform
    combine: Transform

    @classmethod
    def declare(
        cls,
        folder: Location,
        schema: StructType,
        summarise: Transform,
        combine: Transform,
        *partition_by: str,
    ) -> IncrementalAggregateTable:
        """Create the table for an input schema. Both transforms must keep the partition columns."""
        empty_partial = summarise(create_empty_df(folder.spark, schema))
        partials = create_delivery_table(
            folder / "partials", empty_partial.schema, *partition_by
        )
        current = StoredTable(
            folder / "current", combine(empty_partial).schema, partition_by
        )
        return cls(partials, current, summarise, combine)

    def absorb(self, rows: DataFrame, delivery_id: int) -> None:
        """Merge a delivery into the aggregate. Reprocessing a delivery is idempotent."""
        partial = materialize(self.summarise(rows))
        affected_partitions = self.current.partitions_of(partial)
        if affected_partitions:
            write_delivery(self.partials, partial, delivery_id)
            self.current.replace_partitions(
                self.combine(self.partials.read(affected_partitions))
            )

    def read(self) -> DataFrame:
        """Return the aggregate across all processed deliveries."""
        return self.current.read()

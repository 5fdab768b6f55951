"""File-based streaming sources (inboxes) and helpers for replaying tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tieout.session import run_in_parallel
from tieout.sources.locations import Location
from tieout.sources.scratch import scratch_scope

# Takes a micro-batch and its batch ID. Must be idempotent, as a batch may be replayed on restart.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files with a declared schema.

    A backlog is processed in micro-batches of ``batch_bytes`` to limit the work lost on failure.
    """

    folder: Location
    schema: StructType
    batch_bytes: int = 2**40

    def deliver(self, df: DataFrame) -> None:
        """Write ``df`` to the inbox as new files."""
        df.select(*self.schema.names).write.parquet(
            self.folder.new_child("delivery").path
        )

    def stream(self) -> DataFrame:
        """Return a stream that reads every file once.

        Overrides ``maxFileAge``, as Spark by default skips files a week older than the newest.
        """
        reader = self.folder.spark.readStream.schema(self.schema)
        reader = reader.options(
            maxFileAge="36500d", maxBytesPerTrigger=self.batch_bytes
        )
        return reader.parquet(self.folder.path, recursiveFileLookup=True)


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: Location,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query at an ``interval`` like '5 minutes', or for available data only."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint.path).start()


def split_by_arrival(
    *tables: tuple[DataFrame, str], count: int = 3
) -> list[list[DataFrame]]:
    """Split (DataFrame, arrival column) pairs into deliveries covering equal date ranges."""
    epoch_days = [unix_date(to_date(arrival_col)) for _, arrival_col in tables]
    arrivals = reduce(
        DataFrame.union, (df.select(day) for (df, _), day in zip(tables, epoch_days))
    )
    min_day, max_day = arrivals.toDF("day").agg(F.min("day"), F.max("day")).first()
    if min_day is None:
        return [[df for df, _ in tables]]
    buckets = [
        floor((day - min_day) * count / (max_day - min_day + 1)) for day in epoch_days
    ]
    return [
        [
            df.filter(bucket == delivery_index)
            for (df, _), bucket in zip(tables, buckets)
        ]
        for delivery_index in range(count)
    ]


def replay_deliveries(
    deliveries: Sequence[Sequence[DataFrame]],
    handler: BatchHandler,
    work_dir: Location,
    combine: Callable[..., DataFrame] = lambda stream: stream,
) -> None:
    """Replay deliveries in order, resuming the query from its checkpoint for each one.

    A delivery holds one DataFrame per inbox; ``combine`` merges the inbox streams into one.
    """
    inboxes = [
        Inbox(work_dir / f"inbox-{n}", df.schema) for n, df in enumerate(deliveries[0])
    ]
    for delivery in deliveries:
        run_in_parallel(
            *(partial(inbox.deliver, df) for inbox, df in zip(inboxes, delivery))
        )
        stream = combine(*(inbox.stream() for inbox in inboxes))
        start_stream(stream, handler, work_dir / "checkpoint").awaitTermination()

"""A partitioned Parquet table supporting append, partition overwrite and staged rewrite.

The table uses a Hive-style ``column=value`` layout that any engine can read. All file writes and
partition overwrites go through Spark's writer, and each operation can be retried after a failure.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from posixpath import dirname
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tieout.session import map_in_parallel, meanwhile
from tieout.sizing import cluster_by
from tieout.sources.claims import WILDCARD_CLAIM, claim, confirm_claims, overlap
from tieout.sources.locations import Location, ManagedLocation
from tieout.sources.tables import create_empty_df

Partition = tuple

# The null placeholder in Hive-style partition paths, and the characters escaped as %XX.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHAR_CODES = {*range(1, 32), 127, *b"\"#%'*/:=?\\{[]^"}

# Marker files in a rewrite's staging directory. One lists the partitions still to be replaced; the
# other records that they have been truncated, so any rows now in them are the new ones.
_PENDING = "pending.json"
_EMPTIED = "emptied.json"


@dataclass(frozen=True)
class StoredTable:
    """A partitioned Parquet table, created on first write if it doesn't exist.

    A partition is identified by a tuple of values in ``partition_by`` order. A partition column
    may be ``derived`` from other columns, in which case it is not part of the schema.
    """

    folder: Location
    schema: StructType
    partition_by: tuple[str, ...]
    derived: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def declare(
        cls, folder: Location, ddl: str, *partition_by: str, **derived: Column
    ) -> Self:
        """Define a table at ``folder`` from a DDL schema string."""
        return cls(folder, StructType.fromDDL(ddl), (*partition_by, *derived), derived)

    @classmethod
    def copy_of(
        cls,
        df: DataFrame,
        folder: Location,
        *partition_by: str,
        clustered: bool = False,
    ) -> Self:
        """Write ``df`` as a new table, laid out as by ``append``. Fails if ``folder`` exists."""
        table = cls(folder, df.schema, partition_by)
        table.create(df, clustered)
        return table

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def section(self, value: object) -> StoredTable:
        """Return the sub-table for one value of the first partition column."""
        first_column, *remaining_columns = self.partition_by
        schema = StructType(
            [column for column in self.schema if column.name != first_column]
        )
        folder = self.folder / self._path_of((value,))
        return StoredTable(folder, schema, tuple(remaining_columns), self.derived)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``, one small tuple per partition."""
        partitions = self._with_derived(df).select(*self.partition_by).distinct()
        return [tuple(row) for row in partitions.collect()]

    def partition_sums(self, df: DataFrame, column: str) -> dict[Partition, int]:
        """Sum ``column`` for each table partition in ``df``, omitting null sums."""
        sums = self._with_derived(df).groupBy(*self.partition_by).agg(F.sum(column))
        return {
            tuple(row[:-1]): row[-1] for row in sums.collect() if row[-1] is not None
        }

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions matching one of the given prefix tuples.

        Other partitions are never listed, so other writers may modify them concurrently.
        """
        requested_paths = [""] if partitions is None else map(self._path_of, partitions)
        paths = [folder.path for folder in self._existing(requested_paths)]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def expose_as(self, name: str) -> None:
        """Register the table in the catalog if needed, and recover any new partitions."""
        catalog = self.spark.catalog
        if not catalog.tableExists(name):
            catalog.createTable(
                name, path=self.folder.path, source="parquet", mergeSchema="true"
            )
        if self.partition_by:
            catalog.recoverPartitions(name)
        catalog.refreshTable(name)

    def create(self, df: DataFrame, clustered: bool = False) -> None:
        """Write the initial data without staging. Fails if the table directory exists."""
        self._writer(df, clustered).mode("errorifexists").parquet(self.folder.path)

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows. Set ``clustered`` if each task already covers only a few table partitions.

        Spark appends to the same path share a temporary directory, so one job may commit or
        discard the files of another running or failed job. To avoid this, the rows are staged
        first and then moved into the table.
        """
        with self._staging(df, clustered) as staging_dir:
            confirm_claims()
            self._move_in(staging_dir)
        staging_dir.remove()

    @contextmanager
    def prepared_append(
        self, df: DataFrame, clustered: bool = False
    ) -> Iterator[Callable[[], None]]:
        """Stage ``df`` in the background and yield a function that commits the append.

        That function re-raises any write error. If it is never called, the rows are discarded.
        """
        staging_dir = self._new_staging_folder()
        writer = self._writer(df, clustered)

        def commit() -> None:
            write_future.result()
            confirm_claims()
            self._move_in(staging_dir)

        try:
            with meanwhile(
                lambda: writer.parquet((staging_dir / "rows").path)
            ) as write_future:
                yield commit
        finally:
            staging_dir.remove()

    def replace_partitions(self, df: DataFrame, compression: str | None = None) -> None:
        """Replace or add only the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` must not read from this table; use ``rewrite`` for that.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.folder.path, compression=compression)

    def empty_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate the partitions, which ``replace_partitions`` cannot do."""
        self._write_no_rows([self._path_of(partition) for partition in partitions])

    def rewrite(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, which may read from this table.

        The rows are written once, to staging. The partitions are then truncated and the files
        moved in. A failure between those steps loses no data, as ``writing`` resumes the commit.
        """
        if not partitions:
            return
        paths = set(map(self._path_of, partitions))
        with self._staging(df) as staging_dir:
            unexpected_paths = (
                set(map(dirname, self._staged_files(staging_dir))) - paths
            )
            if unexpected_paths:
                raise ValueError(
                    f"rows would replace other partitions: {sorted(unexpected_paths)}"
                )
            confirm_claims()
        (staging_dir / _PENDING).write_json(sorted(paths))
        self._publish(staging_dir, paths)
        staging_dir.remove()

    @contextmanager
    def writing(
        self, partitions: Collection[Partition] | None = None
    ) -> Iterator[None]:
        """Hold an exclusive lock on the partitions or the whole table, or raise ``WriteConflict``.

        Any partially committed rewrite of them left by an interrupted run is completed first.
        """
        requested_paths = (
            {WILDCARD_CLAIM}
            if partitions is None
            else set(map(self._path_of, partitions))
        )
        with claim(
            self.folder / "_claims",
            requested_paths.union(*self._pending(requested_paths).values()),
        ):
            for staging_dir, paths in self._pending(requested_paths).items():
                self._publish(staging_dir, paths)
            yield

    @contextmanager
    def reading(self, partitions: Collection[Partition]) -> Iterator[None]:
        """Hold a shared read lock on the partitions, or raise ``WriteConflict``."""
        requested_paths = set(map(self._path_of, partitions))
        has_pending_rewrite = bool(self._pending(requested_paths))
        read_claim = claim(self.folder / "_claims", requested_paths, to_read=True)
        with self.writing(partitions) if has_pending_rewrite else read_claim:
            yield

    def _pending(self, requested_paths: Collection[str]) -> dict[Location, list[str]]:
        staging_root = self.folder / "_staged"
        manifests = {
            staging_root / name: (staging_root / name / _PENDING).read_json()
            for name in staging_root.entries()
        }
        return {
            staging_dir: paths
            for staging_dir, paths in manifests.items()
            if overlap(paths or [], requested_paths)
        }

    @contextmanager
    def _staging(
        self, df: DataFrame, clustered: bool = False
    ) -> Iterator[ManagedLocation]:
        """Stage ``df`` in the table's partition layout, deleting the files if the block fails."""
        staging_dir = self._new_staging_folder()
        try:
            self._writer(df, clustered).parquet((staging_dir / "rows").path)
            yield staging_dir
        except Exception:
            staging_dir.remove()
            raise

    def _new_staging_folder(self) -> ManagedLocation:
        return (self.folder / "_staged").new_child("write")

    def _staged_files(self, staging_dir: Location) -> list[str]:
        return (staging_dir / "rows").matching(
            "*=*/" * len(self.partition_by) + "part-*"
        )

    def _move_in(self, staging_dir: Location) -> None:
        for relative_path in self._staged_files(staging_dir):
            (staging_dir / "rows" / relative_path).move_into(
                self.folder / dirname(relative_path)
            )

    def _publish(self, staging_dir: Location, paths: Collection[str]) -> None:
        if not (staging_dir / _EMPTIED).exists():
            self._write_no_rows(paths)
            (staging_dir / _EMPTIED).write_json(True)
        self._move_in(staging_dir)
        (staging_dir / _PENDING).write_json([])

    def _existing(self, paths: Iterable[str]) -> list[Location]:
        return [
            folder
            for path in sorted(set(paths))
            if (folder := self.folder / path).exists()
        ]

    def _write_no_rows(self, paths: Collection[str]) -> None:
        """Truncate the partitions by overwriting them with an empty DataFrame.

        The write must be partitioned, or it leaves an empty file that every later scan opens.
        """
        empty_df = self.spark.range(0).withColumn("part", col("id"))

        def truncate(folder: Location) -> None:
            writer = empty_df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.parquet(folder.path, "overwrite", partitionBy="part")

        map_in_parallel(truncate, self._existing(paths))

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        typed_df = self._with_derived(self._typed(df))
        clustered_df = (
            typed_df if clustered else cluster_by(typed_df, self.partition_by)
        )
        return clustered_df.write.partitionBy(*self.partition_by)

    def _typed(self, df: DataFrame) -> DataFrame:
        source_types = {column.name: column.dataType for column in df.schema}
        casts = {
            column.name: col(column.name).cast(column.dataType)
            for column in self.schema
            if source_types.get(column.name) != column.dataType
        }
        return (df.withColumns(casts) if casts else df).select(*self.schema.names)

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(self.derived)) if self.derived else df

    def _path_of(self, partition: Partition) -> str:
        return build_partition_path(self.partition_by, partition)


def build_partition_path(columns: Sequence[str], partition: Partition) -> str:
    """Build the relative Hive-style path that Spark uses for these leading partition values."""
    return "/".join(
        f"{column}={_escape_partition_value(value)}"
        for column, value in zip(columns, partition)
    )


def _escape_partition_value(value: object) -> str:
    text = "" if value is None else str(value)
    return (
        "".join(f"%{ord(c):02X}" if ord(c) in _ESCAPED_CHAR_CODES else c for c in text)
        or _HIVE_DEFAULT_PARTITION
    )

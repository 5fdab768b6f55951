"""Legacy extracts as CSV files with headers, in ``origen=<origin>/id_parametro=<rule>`` folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sequence,
    struct,
    substring,
    substring_index,
    to_json,
    xxhash64,
)

from tieout.functions.csv_fields import split_raw_fields, sanitize_quoting
from tieout.operators.joins import lookup_join
from tieout.sizing import get_shuffle_partitions, estimate_task_count
from tieout.sources.extract_records import (
    FILE_KEY,
    FOLDER_KEY,
    filter_data_records,
    field_at,
    field_name,
    build_file_inventory,
)
from tieout.sources.locations import Location
from tieout.sources.scratch import materialize
from tieout.sources.stored_table import build_partition_path
from tieout.sources.tables import create_small_df

# Spark CSV reader options matching the dialect in ``tieout.functions.csv_fields``. A backslash only
# escapes a quote, never another backslash.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "charToEscapeQuoteEscaping": "\0",
}


@dataclass(frozen=True)
class ExtractFiles:
    """A tree of extract files and its ``inventory``: header widths and record count per file."""

    root: Location
    inventory: DataFrame
    line_end: str | None = None

    @classmethod
    def found_in(cls, root: Location) -> ExtractFiles:
        """Discover files written directly to the folders by another system, with any line ending.

        The inventory parses whole files with the CSV reader, so quoted newlines don't split
        records. With a single-field schema, the reader returns the raw text of every wider record
        in the corrupt record column.
        """
        ddl = "first_field string, raw string, origen string, id_parametro bigint"
        options = _CSV_OPTIONS | {"header": "false", "columnNameOfCorruptRecord": "raw"}
        records = root.spark.read.schema(ddl).options(**options).csv(root.path)
        position = monotonically_increasing_id().alias("n")
        records = records.select("*", "_metadata.file_name", position)
        header = min_by(struct("first_field", "raw"), "n")["raw"]
        width = coalesce(
            array_size(split_raw_fields(btrim(header, lit("\r\n")))), lit(1)
        )
        inventory = records.groupBy(*FILE_KEY).agg(
            (count("*") - 1).alias("n_records"),
            width.alias("min_width"),
            width.alias("max_width"),
        )
        return cls(root, inventory)

    def read(self, origin: str, rule_id: int, width: int) -> DataFrame:
        """Read one folder's records as string columns, null-padded or truncated to ``width``."""
        folder = self.root / build_partition_path(FOLDER_KEY, (origin, rule_id))
        if not folder.exists():
            return create_small_df(self.root.spark, [], _build_fields_ddl(width))
        return self._reader(_build_fields_ddl(width)).csv(
            folder.path, recursiveFileLookup=True
        )

    def _reader(self, ddl: str) -> DataFrameReader:
        line_sep_option = {"lineSep": self.line_end} if self.line_end else {}
        return self.root.spark.read.schema(ddl).options(
            **_CSV_OPTIONS, **line_sep_option
        )


class LandedFiles(ExtractFiles):
    """Extract files written from the raw records table."""

    @classmethod
    def land(
        cls, records: DataFrame, root: Location, keep_names: bool = True
    ) -> LandedFiles:
        """Write each file that has a header, in line order. ``root`` must not exist yet.

        A multiline CSV file is not splittable, so large files are written as several parts that
        each repeat the header. If ``keep_names`` is false, files with the same folder and width
        are compacted to avoid small-file overhead. Compacted files are only a working copy, and
        are compressed.
        """
        spark = records.sparkSession
        inventory = materialize(build_file_inventory(records))
        group_key = (*FOLDER_KEY, "stem", "width")
        stem = _safe_file_stem() if keep_names else lit("pooled")
        files = inventory.filter(col("header").isNotNull()).withColumn("stem", stem)
        file_groups = files.groupBy(*group_key).agg(
            F.min("header").alias("header"),
            estimate_task_count(spark, F.sum("n_records")).alias("n_parts"),
        )
        headers = file_groups.select(
            *group_key,
            explode(sequence(lit(0), col("n_parts") - 1)).alias("part"),
            lit(0).alias("line_no"),
            col("header").alias("csv_text"),
        )
        group_lookup = lookup_join(
            files.select("file_name", *group_key),
            file_groups.drop("header"),
            group_key,
            "inner",
        )
        data_rows = lookup_join(
            filter_data_records(records), group_lookup, FILE_KEY, "inner"
        )
        data_rows = data_rows.withColumn(
            "part", pmod(xxhash64("record_id"), col("n_parts"))
        )
        (
            headers.unionByName(data_rows.select(*headers.columns))
            .withColumn("file", concat_ws("~", "stem", "width", "part"))
            .repartition(get_shuffle_partitions(spark), *FOLDER_KEY, "file")
            .sortWithinPartitions(*FOLDER_KEY, "file", "line_no")
            .select(
                *FOLDER_KEY, "file", sanitize_quoting(col("csv_text")).alias("value")
            )
            .write.partitionBy(*FOLDER_KEY, "file")
            .text(root.path, None if keep_names else "gzip", lineSep="\n")
        )
        return cls(root, inventory, "\n")

    def read_all(self) -> DataFrame:
        """Read every record with its file key and a ``fields`` array sized to the file's header.

        A single scan covers all layouts: it reads at the maximum width, then truncates per file.
        """
        max_width = self.inventory.agg(F.max("width")).first()[0] or 1
        ddl = f"{_build_fields_ddl(max_width)}, origen string, id_parametro bigint, file string"
        fields = array(*map(field_at, range(1, max_width + 1))).alias("fields")
        records = self._reader(ddl).csv(self.root.path)
        records = records.select(substring_index("file", "~", 1).alias("stem"), fields)
        files = self.inventory.select(
            *FILE_KEY, "width", _safe_file_stem().alias("stem")
        )
        truncated_fields = F.slice("fields", 1, col("width")).alias("fields")
        return lookup_join(records, files, ["stem"]).select(*FILE_KEY, truncated_fields)


def _safe_file_stem() -> Column:
    """Build a path-safe, length-limited stem from the source file name and a hash of its key."""
    sanitized_name = substring(regexp_replace("file_name", r"[^\w.-]", "_"), 1, 60)
    return concat_ws("-", sanitized_name, md5(to_json(struct(*FILE_KEY))))


def _build_fields_ddl(width: int) -> str:
    return ", ".join(f"{field_name(n)} string" for n in range(1, width + 1))

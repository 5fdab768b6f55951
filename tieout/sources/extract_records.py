"""Raw legacy extracts: a table with one row of unparsed text per CSV record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    repeat,
)

from tieout.functions.csv_fields import split_raw_fields, unquote_field
from tieout.operators.joins import lookup_join

FOLDER_KEY = ("origen", "id_parametro")
FILE_KEY = (*FOLDER_KEY, "file_name")


def field_at(position: int) -> Column:
    """Return the column for the field at a 1-based position in a parsed record."""
    return col(field_name(position))


def field_name(position: int) -> str:
    return f"field_{position}"


def has_text() -> Column:
    """Return a predicate for records that are neither null nor empty."""
    return coalesce(col("csv_text") != "", lit(False))


def filter_data_records(records: DataFrame) -> DataFrame:
    """Filter out headers and empty records."""
    return records.filter((col("line_no") > 0) & (col("csv_text") != ""))


def split_records(records: DataFrame, width: int) -> DataFrame:
    """Add ``n_fields`` and the first ``width`` fields as columns. Missing fields are null."""
    fields = {
        field_name(n): unquote_field(get("_raw", n - 1)) for n in range(1, width + 1)
    }
    split_df = records.withColumn("_raw", split_raw_fields(col("csv_text")))
    return split_df.withColumns({"n_fields": array_size("_raw"), **fields}).drop("_raw")


def get_file_headers(records: DataFrame) -> DataFrame:
    """Return the header text and ``width`` for each file that has a header.

    If a file has several headers, the first received is used, while ``min_width`` and
    ``max_width`` are computed over all of them.
    """
    headers = records.filter((col("line_no") == 0) & (col("csv_text") != ""))
    return (
        split_records(headers, 0)
        .groupBy(*FILE_KEY)
        .agg(
            min_by("csv_text", "record_id").alias("header"),
            min_by("n_fields", "record_id").alias("width"),
            F.min("n_fields").alias("min_width"),
            F.max("n_fields").alias("max_width"),
        )
    )


def explode_record_fields(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Explode data records to one row per header field, with a 0-based ``position`` and ``text``.

    Returns the same values as reading the records back from CSV, without writing any files.
    """
    data_rows = lookup_join(
        filter_data_records(records),
        headers.select(*FILE_KEY, "width"),
        FILE_KEY,
        "inner",
    )
    padded_text = concat("csv_text", repeat(lit(","), col("width")))
    fields = F.slice(split_raw_fields(padded_text), lit(1), col("width"))
    cells = data_rows.select(*FOLDER_KEY, posexplode(fields).alias("position", "text"))
    return cells.withColumn("text", unquote_field(col("text")))


def build_file_inventory(records: DataFrame) -> DataFrame:
    """Count the data records per file and left join the columns from ``get_file_headers``."""
    is_data = (col("line_no") > 0) & has_text()
    counts = records.groupBy(*FILE_KEY).agg(count_if(is_data).alias("n_records"))
    return counts.join(get_file_headers(records), list(FILE_KEY), "left")


def build_folder_inventory(file_inventory: DataFrame) -> DataFrame:
    """Aggregate a file inventory by origin and rule."""
    return file_inventory.groupBy(*FOLDER_KEY).agg(
        count("*").alias("n_files"),
        F.sum("n_records").alias("n_records"),
        F.min("min_width").alias("min_width"),
        F.max("max_width").alias("max_width"),
    )

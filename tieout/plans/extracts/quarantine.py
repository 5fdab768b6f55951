"""Quarantine malformed extract records that would silently lose values during reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from tieout.functions.values import date_text, text_amount, whole_number
from tieout.operators.joins import lookup_join
from tieout.sizing import spread
from tieout.sources.extract_records import (
    FILE_KEY,
    field_at,
    get_file_headers,
    has_text,
    split_records,
)
from tieout.sources.locations import Location
from tieout.sources.scratch import materialize, create_work_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Return non-header records with their validation errors in ``reasons`` ('' if valid)."""

    def is_unparseable(position: int, parsed_value: Column) -> Column:
        return (
            (col("extracto") == "detalle")
            & field_at(position).isNotNull()
            & parsed_value.isNull()
        )

    error_conditions = {
        "width": ~col("n_fields").eqNullSafe(col("width")),
        "date": date_text(field_at(1)).isNull(),
        "formato": is_unparseable(2, whole_number(field_at(2), "int")),
        "saldo": is_unparseable(5, text_amount(field_at(5))),
        "cantidad": is_unparseable(6, text_amount(field_at(6))),
    }
    error_names = concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )
    header_widths = materialize(get_file_headers(records).select(*FILE_KEY, "width"))
    parsed_records = split_records(
        lookup_join(
            spread(records).filter(col("line_no") > 0), header_widths, FILE_KEY
        ),
        6,
    )
    reasons = when(has_text(), error_names).otherwise("empty")
    return parsed_records.select(*records.columns, reasons.alias("reasons"))


def validate_and_store_records(
    records: DataFrame, output_dir: Location
) -> tuple[StoredTable, StoredTable]:
    """Write accepted and quarantined records as two tables, in one pass without a shuffle."""
    status = when(col("reasons") == "", "accepted").otherwise("quarantined")
    validated_records = with_validation_errors(records).withColumn("verdict", status)
    table = StoredTable.copy_of(
        validated_records, output_dir, "verdict", clustered=True
    )
    return table.section("accepted"), table.section("quarantined")


def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined extract records with their validation errors."""
    records = Tables(spark, data_dir)["extract_records"]
    _, quarantine = validate_and_store_records(
        records, create_work_dir(spark, "screening") / "records"
    )
    return quarantine.read().select(
        "record_id", "file_name", "line_no", "reasons", "csv_text"
    )

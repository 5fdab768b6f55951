"""Parse raw CSV records into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from tieout.functions.values import (
    AMOUNT_TYPE,
    date_text,
    is_number,
    text_amount,
    whole_number,
)
from tieout.operators.parsing import with_columns_evaluated_once
from tieout.sizing import spread
from tieout.sources.extract_files import LandedFiles
from tieout.sources.extract_records import (
    FOLDER_KEY,
    filter_data_records,
    field_at,
    get_file_headers,
    explode_record_fields,
    split_records,
)
from tieout.sources.scratch import materialize, create_work_dir
from tieout.sources.tables import Tables


def land(records: DataFrame, keep_names: bool = False) -> LandedFiles:
    """Write the records as CSV files in a new work directory; see ``LandedFiles.land``."""
    landing_dir = create_work_dir(records.sparkSession, "extracts") / "files"
    return LandedFiles.land(records, landing_dir, keep_names)


def cast_detail_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast account-level records to their declared types; unparseable fields become null."""
    return _typed(
        records,
        "detalle",
        ("record_id", *passthrough_columns),
        fecha_corte=date_text(field_at(1)),
        formato=whole_number(field_at(2), "int"),
        entidad=field_at(3),
        cuenta=field_at(4),
        saldo=text_amount(field_at(5)),
        cantidad=text_amount(field_at(6)),
    )


def cast_total_records(records: DataFrame) -> DataFrame:
    """Cast the per-entity totals from both origins to their declared types."""
    return _typed(
        records,
        "totales",
        ("origen",),
        fecha_corte=date_text(field_at(1)),
        entidad=field_at(2),
        total=text_amount(field_at(3)),
    )


def _typed(
    records: DataFrame,
    extract_type: str,
    passthrough_columns: tuple[str, ...],
    **columns: Column
) -> DataFrame:
    parsed_records = split_records(
        filter_data_records(records.filter(col("extracto") == extract_type)),
        len(columns),
    )
    return with_columns_evaluated_once(parsed_records, **columns).select(
        *passthrough_columns, *columns
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Count values matching each type and infer the narrowest type, per origin, rule and field."""
    value = col("text")

    def all_values_match(count_column: str) -> Column:
        return (col(count_column) == col("n_values")) & (col("n_values") > 0)

    inferred_type = (
        when(all_values_match("n_whole"), "bigint")
        .when(all_values_match("n_number"), AMOUNT_TYPE.simpleString())
        .when(all_values_match("n_date"), "date")
        .otherwise("string")
    )
    return (
        explode_record_fields(spread(records), materialize(get_file_headers(records)))
        .groupBy(*FOLDER_KEY, (col("position") + 1).alias("field_no"))
        .agg(
            count_if(value.isNull()).alias("n_null"),
            count(value).alias("n_values"),
            count(whole_number(value)).alias("n_whole"),
            count(when(is_number(value), 1)).alias("n_number"),
            count(date_text(value)).alias("n_date"),
        )
        .withColumn("inferred", inferred_type)
    )


def extract_csv_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with differing layouts, returning each data record as an array of strings."""
    return land(Tables(spark, data_dir)["extract_records"], keep_names=True).read_all()


def extract_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each extract's column types, showing how many values prevent a narrower type."""
    return infer_types(Tables(spark, data_dir)["extract_records"])


def extract_detail_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account-level extract with typed cut date and keys, and two-decimal measures."""
    return cast_detail_records(spread(Tables(spark, data_dir)["extract_records"]))

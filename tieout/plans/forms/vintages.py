"""Loan vintage analysis, the business purpose of the filed forms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lag,
    last_day,
    lit,
    trunc,
    when,
)

from tieout.functions.aggregates import sums
from tieout.functions.logic import all_not_null
from tieout.functions.values import double_amount, month_index, packed_date, ratio
from tieout.operators.parsing import with_columns_evaluated_once
from tieout.operators.ranking import window_by_keys
from tieout.plans.forms import (
    BALANCE,
    ENTITY_KEY,
    LENT,
    LINE_KEY,
    OPENED,
    OVERDUE,
    SERIES_KEY,
    SUBMISSION_KEY,
)
from tieout.plans.forms.cells import cell_number
from tieout.plans.forms.filings import get_latest_transmissions
from tieout.sources.tables import Tables

# Lower bounds of the overdue ratio bands, in percent. Each band is labelled by its lower bound,
# and an implicit first band starts at 0.
OVERDUE_BANDS = (1, 5, 10, 25)

_MEASURE_COLUMNS = {"lent": LENT, "balance": BALANCE, "overdue": OVERDUE}


def get_vintage_lines(rows: DataFrame) -> DataFrame:
    """Return the latest lines with complete vintage data, with their cohort and age in months."""
    measures = {name: cell_number(column) for name, column in _MEASURE_COLUMNS.items()}
    parsed = with_columns_evaluated_once(
        get_latest_transmissions(rows), packed=cell_number(OPENED), **measures
    )
    return (
        with_columns_evaluated_once(parsed, opened=packed_date(col("packed")))
        .filter((col("opened") <= col("fecha_corte")) & all_not_null(_MEASURE_COLUMNS))
        .select(
            *SUBMISSION_KEY,
            *LINE_KEY,
            trunc("opened", "month").alias("cohort"),
            (month_index("fecha_corte") - month_index("opened")).alias("age_months"),
            *(double_amount(col(name)).alias(name) for name in _MEASURE_COLUMNS),
        )
    )


def compute_vintage_curves(rows: DataFrame) -> DataFrame:
    """Compute lent, outstanding and overdue totals and their ratios by form, cohort and age."""
    return (
        get_vintage_lines(rows)
        .groupBy("codigo_formato", "cohort", "age_months")
        .agg(
            count("*").alias("n_lines"),
            count_distinct(*ENTITY_KEY).alias("n_entities"),
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
        )
        .withColumn("overdue_ratio", ratio("overdue", "balance"))
        .withColumn("outstanding_ratio", ratio("balance", "lent"))
    )


def compute_roll_rates(
    rows: DataFrame, bands: Sequence[int] = OVERDUE_BANDS
) -> DataFrame:
    """Compute month-over-month transitions of series between overdue bands, per form and month.

    ``balance`` is the balance before the transition, and ``roll_rate`` is its share of the origin
    band's total. Only series with a positive balance in both months are included.
    """
    reached_bands = (
        when(col("overdue") * 100 >= col("balance") * band, band) for band in bands
    )
    month = month_index("month_end")
    series_window = window_by_keys(SERIES_KEY).orderBy("month_end")
    from_band_key = ("codigo_formato", "month_end", "from_band")
    from_band_total = F.sum("balance").over(Window.partitionBy(*from_band_key))
    return (
        get_vintage_lines(rows)
        .dropna(subset=LINE_KEY)
        .groupBy(*SERIES_KEY, last_day("fecha_corte").alias("month_end"))
        .agg(*sums("balance", "overdue"))
        .filter(col("balance") > 0)
        .withColumn("to_band", greatest(lit(0), *reached_bands))
        .withColumns(
            {
                "from_band": lag("to_band").over(series_window),
                "owed": lag("balance").over(series_window),
                "months_since": month - lag(month).over(series_window),
            }
        )
        .filter(col("months_since") == 1)
        .groupBy(*from_band_key, "to_band")
        .agg(count("*").alias("n_series"), F.sum("owed").alias("balance"))
        .withColumn("roll_rate", ratio("balance", from_band_total))
    )


def vintage_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the balance rolls into a worse or better overdue band each month."""
    return compute_roll_rates(Tables(spark, data_dir)["form_rows"])


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vintage curves: the overdue ratio of loans by origination month and age."""
    return compute_vintage_curves(Tables(spark, data_dir)["form_rows"])

"""Column profiling, outlier detection and consistency checks for reported values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    rint,
    struct,
    when,
    xxhash64,
)

from tieout.functions.values import double_amount, number, packed_date, ratio
from tieout.operators.parsing import with_columns_evaluated_once
from tieout.operators.ranking import with_median_and_mad
from tieout.operators.unpivot import unpivot_values, value_columns
from tieout.plans.forms import (
    BALANCE,
    LENT,
    LINE_KEY,
    LOANS,
    OPENED,
    OVERDUE,
    OVERDUE_LOANS,
    PROVISIONS,
    SERIES_KEY,
    SUBMISSION_KEY,
)
from tieout.plans.forms.cells import CELL_KEY, cell_number, get_numeric_cells
from tieout.sizing import spread
from tieout.sources.tables import Tables

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
_SKETCH_BITS = 15
# The approximate median has a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each form's value columns.

    Row counts, minimum and maximum are exact. The distinct count and median are approximate.
    """
    text, value = col("raw_text"), col("valor")
    sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
    return (
        unpivot_values(rows.select("codigo_formato", *value_columns(rows)))
        .withColumn("valor", number(text))
        .groupBy("codigo_formato", "numero_columna")
        .agg(
            count_if(text.isNull()).alias("n_null"),
            (count(text) - count(value)).alias("n_rejected"),
            count(value).alias("n_numbers"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
            percentile_approx(value, 0.5, _RANK_ACCURACY).alias("median"),
        )
    )


def find_value_outliers(
    rows: DataFrame, min_cells: int = 6, mad_threshold: int = 10
) -> DataFrame:
    """Find balances and overdue balances over ``mad_threshold`` MADs from their series median.

    The median absolute deviation (MAD) is used because the outliers themselves can't inflate it.
    """
    lines = rows.dropna(subset=LINE_KEY).select(
        *SUBMISSION_KEY, "cidt", *LINE_KEY, BALANCE, OVERDUE
    )
    cells = with_columns_evaluated_once(
        get_numeric_cells(lines), amount=double_amount(col("valor"))
    )
    cells = cells.select(*CELL_KEY, col("amount").alias("valor"))
    deviation = col("valor") - col("median")
    mad = col("spread")
    return (
        with_median_and_mad(
            cells.dropna(subset=["valor"]), [*SERIES_KEY, "numero_columna"], "valor"
        )
        .filter(
            (col("n_values") >= min_cells)
            & (mad > 0)
            & (F.abs(deviation) > mad * mad_threshold)
        )
        .select(
            *CELL_KEY,
            "valor",
            col("median").cast("double"),
            mad.cast("double"),
            ratio(deviation, mad).alias("score"),
        )
    )


def consistency_checks() -> dict[str, Column]:
    """Return the row-level consistency checks by name. A check is null if any input is null."""
    loans, balance = col(LOANS), col(BALANCE)
    return {
        "opened_by_cut_date": packed_date(col(OPENED)) <= col("fecha_corte"),
        "loans_are_a_count": (loans >= 0) & (loans == rint(loans)),
        "balance_within_lent": balance <= col(LENT),
        "balance_not_negative": balance >= 0,
        "overdue_within_balance": col(OVERDUE) <= balance,
        "overdue_loans_within_loans": col(OVERDUE_LOANS) <= loans,
        "provisions_within_balance": col(PROVISIONS) <= balance,
    }


def summarize_failed_checks(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Count the checked and failing rows for each submission and failed check.

    Value columns are parsed as numbers before the checks are evaluated.
    """
    counts = (
        struct(
            lit(name).alias("check_name"),
            count(name).alias("n_checked"),
            count_if(~col(name)).alias("n_failed"),
        )
        for name in checks
    )
    return (
        rows.withColumns({name: cell_number(name) for name in value_columns(rows)})
        .select(
            *SUBMISSION_KEY,
            *(condition.alias(name) for name, condition in checks.items()),
        )
        .groupBy(*SUBMISSION_KEY)
        .agg(array(*counts).alias("counts"))
        .select(*SUBMISSION_KEY, inline("counts"))
        .filter(col("n_failed") > 0)
    )


def form_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submissions with inconsistent values, such as an overdue amount above the balance."""
    return summarize_failed_checks(
        spread(Tables(spark, data_dir)["form_rows"]), consistency_checks()
    )


def form_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every form column: nulls, parse failures, range, distinct count and median."""
    return profile_columns(spread(Tables(spark, data_dir)["form_rows"]))


def form_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported balances that are outliers in their line's history, such as unit errors."""
    return find_value_outliers(Tables(spark, data_dir)["form_rows"])

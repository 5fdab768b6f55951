"""Forecast a loan vintage's overdue ratio from the past development of vintages of the same age."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    last_day,
    least,
    lit,
    median,
    when,
)

from tieout.functions.values import month_index
from tieout.operators.joins import lookup_join
from tieout.operators.parsing import with_columns_evaluated_once
from tieout.plans.forms import BALANCE, LINE_KEY, OVERDUE, SERIES_KEY
from tieout.plans.forms.cells import cell_number
from tieout.plans.forms.typed_facts import opening_date
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables

# Vintages at least this many months old have stabilized and share one age bucket.
_MATURE_AGE = 24
# Weight of the prior (the median across all ages), as a number of observations of one age.
_PRIOR_OBSERVATIONS = 1
# Cap growth factors to bound the number of distinct values that the medians have to sort.
_MAX_DEVELOPMENT_FACTOR = 100


def compute_overdue_ratios(rows: DataFrame) -> DataFrame:
    """Compute the overdue-to-balance ratio and age per series and cut date, from plausible rows."""
    balance = col("balance")
    overdue = col("overdue")
    age = month_index("fecha_corte") - month_index(F.min("opened"))
    lines = rows.dropna(subset=LINE_KEY)
    return (
        with_columns_evaluated_once(
            lines, balance=cell_number(BALANCE), overdue=cell_number(OVERDUE)
        )
        .filter((balance > 0) & overdue.between(0, balance))
        .withColumn("opened", opening_date())
        .groupBy(*SERIES_KEY, "fecha_corte")
        .agg(
            (F.sum(overdue) / F.sum(balance)).alias("ratio"),
            when(age >= 0, least(age, lit(_MATURE_AGE))).alias("age"),
        )
    )


def estimate_development_factors(ratios: DataFrame, horizon_months: int) -> DataFrame:
    """Estimate the median growth ``factor`` and ``onset`` (the ratio reached from zero) per age.

    Medians minimize absolute error and are robust to unit errors. Their inputs are rounded to a
    fixed precision, which bounds memory use and makes them independent of row order. Ages with
    fewer observations are shrunk more strongly toward the medians across all ages.
    """
    with_month = ratios.withColumn("month", month_index("fecha_corte"))
    start, end = col("ratio"), col("later")
    future_ratios = with_month.select(
        *SERIES_KEY,
        (col("month") - horizon_months).alias("month"),
        start.alias("later"),
    )
    factor = F.round(
        when(start > 0, least(end / start, lit(_MAX_DEVELOPMENT_FACTOR))), 3
    )
    metrics = {"factor": factor, "onset": F.round(when(start == 0, end), 4)}
    observations = with_month.join(future_ratios, [*SERIES_KEY, "month"]).withColumns(
        metrics
    )
    observations = materialize(observations.select("age", *metrics))
    global_medians = observations.agg(*map(median, metrics)).first()

    def shrink_to_prior(name: str, prior: float | None) -> Column:
        median_term = coalesce(count(name) * median(name), lit(0))
        return (median_term + lit(prior) * _PRIOR_OBSERVATIONS) / (
            count(name) + _PRIOR_OBSERVATIONS
        )

    estimates = (
        shrink_to_prior(name, prior).alias(name)
        for name, prior in zip(metrics, global_medians)
    )
    return observations.groupBy("age").agg(*estimates)


def forecast_overdue(
    rows: DataFrame, as_of: date, horizon_months: int = 3
) -> DataFrame:
    """Return each series' ratio at ``as_of``, with its forecast and actual ratio at the horizon."""
    ratios = materialize(compute_overdue_ratios(rows))
    cut_date = col("fecha_corte")
    factors = estimate_development_factors(
        ratios.filter(cut_date <= as_of), horizon_months
    )
    actuals = ratios.filter(
        cut_date == last_day(add_months(lit(as_of), horizon_months))
    )
    current_ratio = col("ratio")
    projected_ratio = when(current_ratio == 0, col("onset")).otherwise(
        current_ratio * col("factor")
    )
    return (
        lookup_join(
            ratios.filter(cut_date == as_of), factors, ["age"], nulls_match=True
        )
        .join(
            actuals.select(*SERIES_KEY, current_ratio.alias("actual")),
            list(SERIES_KEY),
            "left",
        )
        .select(
            *SERIES_KEY,
            current_ratio.alias("ratio_now"),
            "actual",
            least(coalesce(projected_ratio, current_ratio), lit(1.0)).alias("forecast"),
        )
    )


def vintage_overdue_forecast(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 9, 30)
) -> DataFrame:
    """Forecast each vintage's overdue ratio three months ahead, as a baseline for later filings."""
    return forecast_overdue(Tables(spark, data_dir)["form_rows"], as_of)

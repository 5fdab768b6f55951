"""Predict which warehouse rows will fail reconciliation before their extract arrives."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    lag,
    lit,
    log,
    log1p,
    row_number,
    signum,
    when,
)

from tieout.functions.logic import all_of, any_of, is_blank, all_not_null
from tieout.functions.values import zero_if_null
from tieout.operators.joins import lookup_join
from tieout.operators.reconcile import is_within_tolerance
from tieout.plans.recon.accounts import (
    ACCOUNT_KEY,
    JOIN_KEY,
    MEASURES,
    read_source_and_target,
)
from tieout.sources.scratch import materialize

# Smoothing strength: at this many labelled rows, an account's break rate and its form's have
# equal weight.
_PRIOR_ROWS = 3


def label_target_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Set ``label`` to 1 for each warehouse row with any reconciliation break, otherwise 0.

    A row is within tolerance of all source records for its key if it is within tolerance of their
    minimum and maximum.
    """
    bounds = {
        f"{agg_func.__name__}_{measure}": (measure, agg_func(zero_if_null(measure)))
        for measure in MEASURES
        for agg_func in (F.min, F.max)
    }
    source_ranges = source.groupBy(*JOIN_KEY).agg(
        *(expr.alias(name) for name, (_, expr) in bounds.items())
    )
    is_correct = all_not_null(bounds) & all_of(
        is_within_tolerance(m, name) for name, (m, _) in bounds.items()
    )
    return lookup_join(target, source_ranges, JOIN_KEY).select(
        "row_id", *JOIN_KEY, *MEASURES, (~is_correct).cast("int").alias("label")
    )


def build_risk_features(rows: DataFrame, cutoff: date) -> DataFrame:
    """Build the features available at booking time from each row and its account and form history.

    To avoid leakage, labels on or after the cutoff are masked and account history covers only
    earlier cut dates. Features are discretized so that there are few distinct examples.
    """
    known_label = when(col("fecha_corte") < cutoff, col("label"))
    magnitude = log1p(F.abs("saldo"))
    stats_by_date = rows.groupBy(*JOIN_KEY).agg(
        count("*").alias("copies"),
        count(known_label).alias("known"),
        zero_if_null(F.sum(known_label)).alias("breaks"),
        F.max(magnitude).alias("magnitude"),
        F.max(signum("saldo")).alias("sign"),
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("fecha_corte")
    preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    history = stats_by_date.select(
        *JOIN_KEY,
        "copies",
        *(
            zero_if_null(F.sum(name).over(preceding_window)).alias(name)
            for name in ("known", "breaks")
        ),
        *(
            lag(name).over(account_window).alias(f"last_{name}")
            for name in ("magnitude", "sign")
        ),
        (row_number().over(account_window) == 1).alias("first_seen"),
    )
    form_rate = (zero_if_null(F.sum(known_label)) + 1) / (count(known_label) + 2)
    form_rates = rows.groupBy("formato").agg(form_rate.alias("form_rate"))

    account_rate = (col("breaks") + _PRIOR_ROWS * col("form_rate")) / (
        col("known") + _PRIOR_ROWS
    )
    features = {
        "account_odds": F.round(_log_odds(account_rate), 1),
        "form_odds": F.round(_log_odds(col("form_rate")), 1),
        "new_account": col("first_seen"),
        "repeated_key": col("copies") > 1,
        "blank_key": any_of(is_blank(col(name)) for name in ACCOUNT_KEY),
        "null_measure": any_of(col(name).isNull() for name in MEASURES),
        "no_cents": col("saldo") == floor("saldo"),
        "jumped": F.abs(magnitude - col("last_magnitude")) > 1,
        "changed_sign": signum("saldo") != col("last_sign"),
    }
    enriched = lookup_join(rows, history, JOIN_KEY, nulls_match=True)
    enriched = lookup_join(
        enriched, materialize(form_rates), ["formato"], nulls_match=True
    )
    feature_columns = (
        zero_if_null(expr.cast("double")).alias(name) for name, expr in features.items()
    )
    return enriched.select("row_id", "fecha_corte", "label", *feature_columns)


def fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression of ``label`` on all other columns and return a score expression."""
    feature_names = [name for name in examples.columns if name != "label"]
    weighted = materialize(examples.groupBy(*examples.columns).count())
    class_counts = dict(weighted.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2))
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        weighted
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, maxIter=25).fit(
        vectors
    )
    # Round to four decimals so that floating-point summation order doesn't affect the scores.
    weights = model.coefficients.toArray().round(4).tolist()
    terms = (weight * col(name) for weight, name in zip(weights, feature_names))
    return 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 4)))))


def score_break_risk(source: DataFrame, target: DataFrame, cutoff: date) -> DataFrame:
    """Train on rows before the cutoff and return scores and labels for rows on or after it."""
    labelled = materialize(
        label_target_rows(source, target.dropna(subset=["fecha_corte"]))
    )
    examples = materialize(build_risk_features(labelled, cutoff))
    is_before_cutoff = col("fecha_corte") < cutoff
    score = fit_risk_model(
        examples.filter(is_before_cutoff).drop("row_id", "fecha_corte")
    )
    return examples.filter(~is_before_cutoff).select(
        "row_id", "label", score.alias("score")
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def recon_break_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Estimate the probability that each recent warehouse row fails reconciliation."""
    return score_break_risk(*read_source_and_target(spark, data_dir), cutoff)

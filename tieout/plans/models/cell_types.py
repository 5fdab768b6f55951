"""Infer a reported column's data type from its values alone."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    get,
    lit,
    log10,
    nullif,
    rint,
    when,
)

from tieout.functions.values import packed_date
from tieout.plans.forms import SUBMISSION_KEY
from tieout.plans.forms.layout import resolved_cells
from tieout.plans.forms.typed_facts import DATA_TYPES
from tieout.sizing import spread
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables

EXAMPLE_KEY = (*SUBMISSION_KEY, "numero_columna")


def build_column_examples(cells: DataFrame) -> DataFrame:
    """Compute value features per submission and column, with the data type index as ``label``.

    The label is null unless the layout maps the cells to exactly one known type.
    """

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("int"))

    value = col("valor")
    magnitude = when(value != 0, log10(F.abs(value)))
    features = {
        "whole_share": fraction_where(value == rint(value)),
        "zero_share": fraction_where(value == 0),
        "date_share": fraction_where(when(value != 0, packed_date(value).isNotNull())),
        "fewest_digits": F.min(magnitude),
        "most_digits": F.max(magnitude),
        "digit_range": F.max(magnitude) - F.min(magnitude),
    }
    type_index = (
        nullif(array_position(lit(list(DATA_TYPES)), col("tipdat_nombre")), lit(0)) - 1
    )
    return cells.groupBy(*EXAMPLE_KEY).agg(
        when(F.min(type_index) == F.max(type_index), F.min(type_index)).alias("label"),
        *(
            coalesce(feature, lit(-1.0)).alias(name)
            for name, feature in features.items()
        ),
    )


def predict_types(
    rows: DataFrame, tables: Mapping[str, DataFrame], cutoff: date
) -> DataFrame:
    """Return the known and predicted type of each column filed on or after the cutoff.

    A decision tree is trained on the earlier filings. Without training data, every prediction
    defaults to amount, the most common type.
    """
    examples = materialize(build_column_examples(resolved_cells(rows, tables)))
    feature_names = [
        name for name in examples.columns if name not in (*EXAMPLE_KEY, "label")
    ]
    vectors = VectorAssembler(inputCols=feature_names, outputCol="features").transform(
        examples
    )
    is_before_cutoff = col("fecha_corte") < cutoff
    training = vectors.filter(is_before_cutoff & col("label").isNotNull())
    holdout = vectors.filter(~is_before_cutoff)
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", lit(0))
    else:
        tree = DecisionTreeClassifier(
            maxDepth=7, maxBins=128, impurity="entropy", seed=1
        )
        predictions = tree.fit(training).transform(holdout)
    type_names = lit(list(DATA_TYPES))
    known_type, predicted_type = (
        get(type_names, col(name).cast("int")) for name in ("label", "prediction")
    )
    return predictions.select(
        *EXAMPLE_KEY,
        known_type.alias("known_type"),
        predicted_type.alias("predicted_type"),
    )


def form_cell_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict data types of recent columns, to suggest missing types and detect shifted columns."""
    tables = Tables(spark, data_dir)
    return predict_types(spread(tables["form_rows"]), tables, cutoff)

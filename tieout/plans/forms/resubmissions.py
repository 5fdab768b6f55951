"""Detect resubmissions and summarize what changed between transmissions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from tieout.functions.values import double_amount, zero_if_null
from tieout.operators.joins import lookup_join
from tieout.operators.ranking import get_top_n_per_group
from tieout.plans.forms import LINE_KEY, FORM_TRANSMISSION_KEY, SUBMISSION_KEY
from tieout.plans.forms.cells import get_numeric_cells
from tieout.sources.scratch import materialize
from tieout.sources.tables import Tables


def diff_transmissions(rows: DataFrame) -> DataFrame:
    """Compare the two latest transmissions of each resubmission, column by column.

    Rows are deduplicated, then amounts are summed per line and column. Columns with no added,
    removed or changed line totals are omitted.
    """
    transmissions = rows.groupBy(*FORM_TRANSMISSION_KEY).agg(
        F.max("recibido_en").alias("received")
    )
    newest_first = [desc("received"), desc("cidt")]
    latest_two = get_top_n_per_group(
        transmissions, SUBMISSION_KEY, newest_first, 2, "age"
    )
    latest_two = latest_two.withColumn(
        "oldest", F.max("age").over(Window.partitionBy(*SUBMISSION_KEY))
    )
    resubmitted = materialize(
        latest_two.filter(col("oldest") == 2).select(*FORM_TRANSMISSION_KEY, "age")
    )

    cells = get_numeric_cells(
        lookup_join(
            rows, resubmitted, FORM_TRANSMISSION_KEY, "inner", nulls_match=True
        ).distinct()
    )
    amount = double_amount(col("valor"))
    after, before = col("after"), col("before")
    return (
        cells.groupBy(*SUBMISSION_KEY, *LINE_KEY, "numero_columna")
        .agg(
            F.sum(when(col("age") == 1, amount)).alias("after"),
            F.sum(when(col("age") == 2, amount)).alias("before"),
        )
        .filter(~after.eqNullSafe(before))
        .groupBy(*SUBMISSION_KEY, "numero_columna")
        .agg(
            count_if(before.isNull()).alias("n_added"),
            count_if(after.isNull()).alias("n_removed"),
            count_if(after != before).alias("n_changed"),
            F.sum(zero_if_null(after) - zero_if_null(before)).alias("net_change"),
        )
    )


def form_transmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the corrections in resubmitted forms, column by column."""
    return diff_transmissions(Tables(spark, data_dir)["form_rows"])

"""Reports built from the long-format fact table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    last_day,
    when,
)

from tieout.functions.values import double_amount, month_index, ratio
from tieout.plans.facts import FACT_DATE
from tieout.sources.tables import Tables


def fact_amount() -> Column:
    """Return a fact's monetary value as a decimal with scale 2."""
    return double_amount(col("fcsc_columna_valor"))


def compute_entity_totals(facts: DataFrame) -> DataFrame:
    """Count facts, form versions and batches, and sum the amounts, per date and entity."""
    return (
        facts.groupBy(FACT_DATE, "fcsc_ent_id", "fcsc_for_id", "sk_lote")
        .agg(count("*").alias("n_facts"), F.sum(fact_amount()).alias("total"))
        .groupBy(FACT_DATE, "fcsc_ent_id")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            count_distinct("fcsc_for_id").alias("n_versions"),
            count_distinct("sk_lote").alias("n_batches"),
            F.sum("total").alias("total"),
        )
    )


def pivot_to_wide(
    facts: DataFrame, form_columns: DataFrame, width: int = 12
) -> DataFrame:
    """Pivot to one row per entity, cut date and line, with values in ``col1`` to ``col<width>``.

    Facts have no sequence number, so all vintages of a line are summed.
    """
    column_code = col("col_codigo")
    value = col("figure")
    line_key = ("fcsc_for_id", "fcsc_ent_id", "fcsc_uca_id", "fcsc_rgl_id", FACT_DATE)
    return (
        facts.join(form_columns, col("fcsc_col_id") == col("col_id"), "left")
        .withColumn("figure", coalesce(fact_amount(), "fcsc_columna_numero"))
        .groupBy(*line_key)
        .agg(
            *(
                F.sum(when(column_code == n, value)).alias(f"col{n}")
                for n in range(1, width + 1)
            ),
            F.min("fcsc_columna_fecha").alias("first_date"),
            count("*").alias("n_facts"),
            count_if(column_code.isNull() | ~column_code.between(1, width)).alias(
                "n_unplaced"
            ),
        )
    )


def compute_monthly_changes(
    facts: DataFrame, form_versions: DataFrame, form_columns: DataFrame
) -> DataFrame:
    """Compute month-over-month changes in totals per form, entity and column, across versions."""
    series_key = ("for_codigo", "fcsc_ent_id", "col_codigo")
    series_window = Window.partitionBy(*series_key).orderBy("month_end")
    month = month_index("month_end")
    previous_total = when(
        lag(month).over(series_window) == month - 1, lag("total").over(series_window)
    )
    return (
        facts.dropna(subset=["fcsc_ent_id", "fcsc_columna_valor"])
        .join(form_versions, col("fcsc_for_id") == col("for_id"))
        .join(form_columns, col("fcsc_col_id") == col("col_id"))
        .groupBy(*series_key, last_day(FACT_DATE).alias("month_end"))
        .agg(F.sum(fact_amount()).alias("total"))
        .filter(col("total").isNotNull())
        .withColumn("previous", previous_total)
        .withColumn("change", col("total") - col("previous"))
        .withColumn("change_ratio", ratio("change", F.abs("previous")))
    )


def facts_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format facts back to the form's wide layout."""
    tables = Tables(spark, data_dir)
    return pivot_to_wide(tables["form_facts"], tables["form_columns"])


def facts_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month changes as a sanity check on the loaded totals."""
    tables = Tables(spark, data_dir)
    return compute_monthly_changes(
        tables["form_facts"], tables["form_versions"], tables["form_columns"]
    )

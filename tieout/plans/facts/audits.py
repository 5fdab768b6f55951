"""Check the fact table's referential integrity against the dimensions and the batch register."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from tieout.functions.aggregates import count_distinct_with_nulls, sum_if
from tieout.operators.joins import lookup_join
from tieout.operators.validity import END, START, is_valid_on
from tieout.plans.facts import FACT_DATE
from tieout.plans.forms import TRANSMISSION_KEY
from tieout.plans.forms.batches import filter_form_load_entries
from tieout.plans.forms.layout import LAYOUT_DIMENSIONS, layout_table
from tieout.sources.tables import Tables

# Foreign key name -> (fact column, referenced table, referenced id column).
FOREIGN_KEYS = {
    "version": ("fcsc_for_id", "form_versions", "for_id"),
    "entity": ("fcsc_ent_id", "entities", "ent_id"),
    "column": ("fcsc_col_id", "form_columns", "col_id"),
    "unit": ("fcsc_uca_id", "capture_units", "uca_id"),
    "line": ("fcsc_rgl_id", "form_lines", "rgl_id"),
    "batch": ("sk_lote", "batch_register", "sk_lote"),
}


def integrity_audit(facts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count facts per date and foreign key whose id is null, orphaned or not valid on that date.

    The facts are scanned once and pre-aggregated by id before joining the referenced tables.
    """

    def select_reference_ids(fk_name: str) -> DataFrame:
        _, table_name, id_column = FOREIGN_KEYS[fk_name]
        is_effective_dated = table_name in LAYOUT_DIMENSIONS
        table = (
            layout_table(tables, table_name)
            if is_effective_dated
            else tables[table_name]
        )
        bounds = (
            col(bound) if is_effective_dated else lit(None) for bound in (START, END)
        )
        return table.select(lit(fk_name), id_column, lit(is_effective_dated), *bounds)

    reference_ids = reduce(
        DataFrame.union, map(select_reference_ids, FOREIGN_KEYS)
    ).toDF("link", "id", "dated", START, END)
    fk_structs = (
        struct(lit(fk_name).alias("link"), col(column).alias("id"))
        for fk_name, (column, _, _) in FOREIGN_KEYS.items()
    )
    id_counts = (
        facts.select(FACT_DATE, inline(array(*fk_structs)))
        .groupBy(FACT_DATE, "link", "id")
        .count()
    )
    has_id = col("id").isNotNull()
    has_reference = col("dated").isNotNull()
    is_valid = coalesce(is_valid_on(FACT_DATE), lit(False))
    return (
        lookup_join(id_counts, reference_ids.distinct(), ["link", "id"])
        .groupBy(FACT_DATE, "link")
        .agg(
            F.sum("count").alias("n_facts"),
            sum_if(~has_id, "count").alias("n_null"),
            sum_if(has_id & ~has_reference, "count").alias("n_unlisted"),
            sum_if(col("dated") & ~is_valid, "count").alias("n_not_valid"),
        )
    )


def audit_batch_lineage(register: DataFrame, facts: DataFrame) -> DataFrame:
    """Summarize the register entries and facts of each batch id and check their consistency."""
    register_stats = (
        filter_form_load_entries(register)
        .groupBy("sk_lote")
        .agg(
            count("*").alias("n_registered"),
            count_distinct_with_nulls(*TRANSMISSION_KEY).alias("n_transmissions"),
            F.min("fecha_ejecucion").alias("first_run"),
        )
    )
    fact_stats = (
        facts.dropna(subset=["sk_lote"])
        .groupBy("sk_lote")
        .agg(
            count("*").alias("n_facts"),
            count_distinct("fcsc_for_id").alias("n_versions"),
        )
    )
    state = (
        when(col("n_registered") == 0, "unregistered")
        .when(col("n_transmissions") > 1, "shared")
        .when(col("n_facts") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        register_stats.join(fact_stats, "sk_lote", "full")
        .fillna(0)
        .withColumn("state", state)
    )


def facts_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every foreign key in the fact table against its dimension or the batch register."""
    tables = Tables(spark, data_dir)
    return integrity_audit(tables["form_facts"], tables)


def batch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit batch lineage to find aborted runs, id collisions and unregistered loads."""
    tables = Tables(spark, data_dir)
    return audit_batch_lineage(tables["batch_register"], tables["form_facts"])

"""Pre-load and post-load checks of submitted forms against the stored facts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tieout.functions.aggregates import sums
from tieout.functions.values import double_amount
from tieout.operators.joins import lookup_join
from tieout.operators.reconcile import (
    CORRECT,
    INCONSISTENT,
    MISSING,
    SURPLUS,
    is_within_tolerance,
)
from tieout.operators.unpivot import value_columns
from tieout.plans.calendar import collect_cut_dates
from tieout.plans.facts import FACT_DATE, FACT_ID_COLUMNS, FACT_VALUE_COLUMNS
from tieout.plans.facts.changes import STORED_SUBMISSION_KEY, get_stored_submission_keys
from tieout.plans.facts.reports import fact_amount
from tieout.plans.forms import BALANCE, SUBMISSION_KEY
from tieout.plans.forms.cells import get_numeric_cells
from tieout.plans.forms.load import create_load_on_copy
from tieout.plans.forms.typed_facts import build_typed_facts, with_counted_line_dates
from tieout.sources.scratch import materialize
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables


def with_submission_key(facts: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add the submission key from the dimension tables, dropping facts with unmatched ids."""
    versions = tables["form_versions"].select(
        col("for_id").alias("fcsc_for_id"), col("for_codigo").alias("codigo_formato")
    )
    entities = tables["entities"].select(
        col("ent_id").alias("fcsc_ent_id"),
        col("ent_tipo").alias("tipo_entidad"),
        col("ent_entidad").alias("codigo_entidad"),
    )
    with_version = lookup_join(facts, versions, ["fcsc_for_id"], "inner")
    with_entity = lookup_join(with_version, entities, ["fcsc_ent_id"], "inner")
    return with_entity.withColumn("fecha_corte", col(FACT_DATE))


def find_restatements(
    rows: DataFrame, facts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the facts that loading ``rows`` would add, remove or change.

    Only previously loaded submissions can be restated, so only their rows are converted to facts.
    """
    stored_keys = facts.select(*STORED_SUBMISSION_KEY).distinct()
    incoming_keys = get_stored_submission_keys(rows, tables)
    reloaded_keys = materialize(
        lookup_join(stored_keys, incoming_keys, STORED_SUBMISSION_KEY, "semi")
    )
    old_facts = lookup_join(facts, reloaded_keys, STORED_SUBMISSION_KEY, "semi")

    submissions = with_submission_key(reloaded_keys, tables).withColumnRenamed(
        "fcsc_ent_id", "ent_id"
    )
    submissions = materialize(submissions.select(*SUBMISSION_KEY, "ent_id").distinct())
    resubmitted = with_counted_line_dates(
        lookup_join(rows, submissions, SUBMISSION_KEY, "semi")
    )
    new_facts = build_typed_facts(
        lookup_join(resubmitted, submissions, SUBMISSION_KEY, "inner"), tables, "copies"
    )
    return _diff_fact_values(old_facts, new_facts)


def _diff_fact_values(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Return the fact keys whose old and new values differ, compared as multisets."""
    fact_key = (*FACT_ID_COLUMNS, FACT_DATE)
    other_values = FACT_VALUE_COLUMNS[1:]
    compared_columns = (*fact_key, *other_values, fact_amount().alias("amount"))
    n_old, n_new = col("n_old"), col("n_new")
    change_type = (
        when(n_old == 0, "added").when(n_new == 0, "removed").otherwise("changed")
    )
    return (
        old_facts.select(
            *compared_columns, lit(1).alias("n_old"), lit(0).alias("n_new")
        )
        .union(new_facts.select(*compared_columns, lit(0), "copies"))
        .groupBy(*fact_key, *other_values, "amount")
        .agg(*sums("n_old", "n_new"))
        .groupBy(*fact_key)
        .agg(
            *sums("n_old", "n_new"),
            F.sum(when(n_old > 0, col("amount") * n_old)).alias("valor_old"),
            F.sum(when(n_new > 0, col("amount") * n_new)).alias("valor_new"),
            bool_or(n_old != n_new).alias("differs"),
        )
        .filter("differs")
        .withColumn("change", change_type)
        .drop("differs")
    )


def reconcile_balances(
    rows: DataFrame, facts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare the sum and count of reported and stored balances for each submission."""
    reported = (
        get_numeric_cells(rows.select(*SUBMISSION_KEY, BALANCE))
        .groupBy(*SUBMISSION_KEY)
        .agg(F.sum(double_amount(col("valor"))).alias("saldo"), count("*").alias("n"))
    )
    balance_columns = tables["form_columns"].filter(
        col("col_codigo") == value_columns(rows)[BALANCE]
    )
    fact_totals = (
        facts.join(balance_columns, col("fcsc_col_id") == col("col_id"), "semi")
        .groupBy(*STORED_SUBMISSION_KEY)
        .agg(F.sum(fact_amount()).alias("saldo_az"), count("*").alias("n_az"))
    )
    stored = (
        with_submission_key(fact_totals, tables)
        .groupBy(*SUBMISSION_KEY)
        .agg(*sums("saldo_az", "n_az"))
    )
    status = (
        when(col("n_az").isNull(), MISSING)
        .when(col("n").isNull(), SURPLUS)
        .when(
            (col("n") == col("n_az")) & is_within_tolerance("saldo", "saldo_az"),
            CORRECT,
        )
        .otherwise(INCONSISTENT)
    )
    return reported.join(stored, list(SUBMISSION_KEY), "full").select(
        *SUBMISSION_KEY, "saldo", "saldo_az", "n", "n_az", status.alias("estado")
    )


def form_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how reloading the pending submissions would change the stored facts."""
    tables = Tables(spark, data_dir)
    return find_restatements(tables["form_rows"], tables["form_facts"], tables)


def form_load_then_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forms, then reconcile each submission's stored balances with the reported ones."""
    tables = Tables(spark, data_dir)
    rows = tables["form_rows"]
    load = create_load_on_copy(tables)
    load.run(rows)
    stored_facts = load.warehouse.facts.read(
        [(cut_date,) for cut_date in collect_cut_dates(rows)]
    )
    reconciled = reconcile_balances(rows, stored_facts, tables)
    output_dir = load.warehouse.folder / "balance_labels"
    # There are few cut dates, so each reconciliation task can write one file per date partition.
    return StoredTable.copy_of(
        reconciled, output_dir, "fecha_corte", clustered=True
    ).read()

"""Remap facts that reference an outdated form layout to the layout valid on their date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from tieout.functions.logic import all_of, any_of
from tieout.operators.joins import lookup_join
from tieout.operators.validity import END, START, is_valid_on
from tieout.plans.facts import FACT_DATE, FACT_PARTITION_COLUMNS
from tieout.plans.facts.changes import MAINTENANCE_BATCH_ID
from tieout.plans.facts.storage import create_working_copy
from tieout.plans.forms.layout import LAYOUT_DIMENSIONS, layout_table, with_layout_ids
from tieout.sources.scratch import materialize
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables

# Dimensions and key columns that identify a fact's position in the form layout.
_LAYOUT_TABLES = ("form_versions", "form_columns", "capture_units", "form_lines")
_LAYOUT_ID_COLUMNS = tuple(LAYOUT_DIMENSIONS[name].gives for name in _LAYOUT_TABLES)
_LAYOUT_KEY = (FACT_DATE, *(f"fcsc_{name}" for name in _LAYOUT_ID_COLUMNS))


def get_layout_key_corrections(
    facts: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Map each layout key with an id not valid on its date to the valid ids for the same codes.

    A valid form version is never changed. A key is corrected only if each of its non-null ids
    resolves to exactly one valid id.
    """
    layout_keys = facts.select(*_LAYOUT_KEY).distinct()
    for table_name, id_column in zip(_LAYOUT_TABLES, _LAYOUT_ID_COLUMNS):
        join_condition = col(f"fcsc_{id_column}") == col(id_column)
        joined = layout_keys.join(
            layout_table(tables, table_name), join_condition, "left"
        )
        is_stale = col(id_column).isNotNull() & ~coalesce(
            is_valid_on(FACT_DATE), lit(False)
        )
        layout_keys = joined.withColumn(f"lapsed_{id_column}", is_stale).drop(
            START, END
        )
    stale_keys = layout_keys.filter(
        any_of(col(f"lapsed_{name}") for name in _LAYOUT_ID_COLUMNS)
    ).select(
        *_LAYOUT_KEY,
        "lapsed_for_id",
        col(FACT_DATE).alias("fecha_corte"),
        col("for_codigo").alias("codigo_formato"),
        col("col_codigo").alias("numero_columna"),
        col("uca_codigo").alias("cod_unidad_captura"),
        col("rgl_codigo").alias("cod_subcuenta"),
    )
    all_ids_resolved = all_of(
        col(f"fcsc_{name}").isNull() | col(name).isNotNull()
        for name in _LAYOUT_ID_COLUMNS
    )
    return (
        with_layout_ids(materialize(stale_keys), tables, *_LAYOUT_TABLES)
        .filter(col("lapsed_for_id") | (col("for_id") == col("fcsc_for_id")))
        .groupBy(*_LAYOUT_KEY)
        .agg(
            count("*").alias("matches"),
            *(F.min(name).alias(name) for name in _LAYOUT_ID_COLUMNS),
        )
        .filter((col("matches") == 1) & all_ids_resolved)
        .drop("matches")
    )


def relink_layout(
    facts: StoredTable, tables: Mapping[str, DataFrame], batch_id: int
) -> None:
    """Apply ``get_layout_key_corrections`` and set ``sk_lote_upd`` to ``batch_id`` where changed."""
    with facts.writing():
        corrections = materialize(get_layout_key_corrections(facts.read(), tables))
        version_mapping = corrections.select(
            *FACT_PARTITION_COLUMNS, "for_id"
        ).distinct()
        candidate_facts = lookup_join(
            facts.read(), version_mapping, FACT_PARTITION_COLUMNS, "inner"
        )
        old_and_new_ids = explode(array("fcsc_for_id", "for_id"))
        affected_partitions = facts.partitions_of(
            candidate_facts.withColumn("fcsc_for_id", old_and_new_ids)
        )

        id_updates = {
            f"fcsc_{name}": coalesce(name, f"fcsc_{name}")
            for name in _LAYOUT_ID_COLUMNS
        }
        update_batch_id = when(col("for_id").isNotNull(), batch_id).otherwise(
            col("sk_lote_upd")
        )
        current_facts = lookup_join(
            facts.read(affected_partitions), corrections, _LAYOUT_KEY, nulls_match=True
        )
        facts.rewrite(
            affected_partitions,
            current_facts.withColumns({**id_updates, "sk_lote_upd": update_batch_id}),
        )


def facts_relink_layout(
    spark: SparkSession, data_dir: str, batch_id: int = MAINTENANCE_BATCH_ID
) -> DataFrame:
    """Return a copy of the fact table with outdated layout ids replaced by valid ones."""
    tables = Tables(spark, data_dir)
    facts = create_working_copy(tables["form_facts"])
    relink_layout(facts, tables, batch_id)
    return facts.read()

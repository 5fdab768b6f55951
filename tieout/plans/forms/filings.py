"""Filing reports: transmissions, duplicate lines, missing months and entity type changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tieout.functions.aggregates import count_distinct_with_nulls
from tieout.functions.values import month_index, zero_if_null
from tieout.operators.chains import resolve_terminal_nodes
from tieout.operators.joins import lookup_join
from tieout.operators.unpivot import value_columns
from tieout.plans.forms import (
    FILER_KEY,
    LINE_KEY,
    FORM_TRANSMISSION_KEY,
    SUBMISSION_KEY,
)
from tieout.sources.scratch import materialize, create_work_dir
from tieout.sources.stored_table import StoredTable
from tieout.sources.tables import Tables


def get_latest_transmissions(df: DataFrame) -> DataFrame:
    """Return the rows of each submission's latest transmission, dropping exact duplicates.

    Ties on the last received timestamp are broken by the larger control id.
    """
    latest_df = (
        df.groupBy(*FORM_TRANSMISSION_KEY)
        .agg(F.max("recibido_en").alias("received"))
        .groupBy(*SUBMISSION_KEY)
        .agg(F.max(struct("received", "cidt"))["cidt"].alias("cidt"))
    )
    return lookup_join(
        df, latest_df, FORM_TRANSMISSION_KEY, "semi", nulls_match=True
    ).distinct()


def find_duplicate_lines(df: DataFrame) -> DataFrame:
    """Find duplicate line keys per submission, classified as ``conflict``, ``resent`` or ``copy``."""
    key_cols = (*SUBMISSION_KEY, *LINE_KEY)
    value_cols = list(value_columns(df))
    duplicates_df = (
        df.groupBy(*key_cols).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)
    )
    kind = (
        when(col("n_sendings") > col("n_cidt"), "conflict")
        .when(col("n_cidt") > 1, "resent")
        .otherwise("copy")
    )
    return (
        lookup_join(
            df.select(*key_cols, "cidt", *value_cols), duplicates_df, key_cols, "inner"
        )
        .distinct()
        .groupBy(*key_cols, "n_rows")
        .agg(
            count_distinct_with_nulls("cidt").alias("n_cidt"),
            count_distinct_with_nulls(*value_cols).alias("n_variants"),
            count("*").alias("n_sendings"),
        )
        .withColumn("kind", kind)
        .drop("n_sendings")
    )


def find_missing_submissions(df: DataFrame) -> DataFrame:
    """Find months with no filing, from each filer's first cut date to the latest of any filer."""
    months_df = materialize(
        df.groupBy(*FILER_KEY, month_index("fecha_corte").alias("month")).agg(
            F.min("fecha_corte").alias("first_filed"),
            F.max("fecha_corte").alias("last_filed"),
        )
    )
    end_month_exclusive = months_df.agg(F.max("month") + 1).first()[0]
    next_filed = lead("first_filed").over(
        Window.partitionBy(*FILER_KEY).orderBy("month")
    )
    n_missing = (
        coalesce(month_index("next_filed"), lit(end_month_exclusive)) - col("month") - 1
    )
    return (
        months_df.withColumn("next_filed", next_filed)
        .filter(n_missing > 0)
        .withColumn("ahead", explode(sequence(lit(1), n_missing)))
        .withColumn("missing_cut", last_day(add_months("last_filed", "ahead")))
        .select(*FILER_KEY, "missing_cut", "last_filed", "next_filed")
    )


def summarize_filings_by_entity(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Summarize the filings of each entity, joining on its homologated type if it has one."""
    join_key = ("tipo_efectivo", "ent_entidad")
    # An empty form code is read back from a partition directory as null.
    form_code = coalesce("codigo_formato", lit("")).alias("codigo_formato")
    filings_df = df.groupBy(
        form_code,
        col("tipo_entidad").alias(join_key[0]),
        col("codigo_entidad").alias(join_key[1]),
    ).agg(
        count("*").alias("n_rows"),
        count_distinct_with_nulls("cidt").alias("n_cidt"),
        F.max("recibido_en").alias("last_received"),
    )
    keyed_entities_df = entities.withColumn(
        "tipo_efectivo", coalesce("ent_tipo_hom", "ent_tipo")
    )
    counts = (zero_if_null(name).alias(name) for name in ("n_rows", "n_cidt"))
    return lookup_join(keyed_entities_df, filings_df, join_key).select(
        "ent_id", "codigo_formato", "tipo_efectivo", *counts, "last_received"
    )


def resolve_homologation_chains(entities: DataFrame) -> DataFrame:
    """Follow the homologation chain of each entity type and code to its terminal node.

    The outcome is ``resolved`` if that node is in ``entities``, ``dangling`` if it is not, or
    ``cycle`` if the chain never terminates.
    """
    node_key = ("ent_tipo", "ent_entidad")
    nodes_df = entities.groupBy(*node_key).agg(
        F.min("ent_tipo_hom").alias("successor"), F.min("ent_id").alias("final_ent_id")
    )
    edges_df = nodes_df.filter(col("successor").isNotNull())
    terminals_df = resolve_terminal_nodes(
        edges_df, ["ent_entidad"], "ent_tipo", "successor"
    )
    entity_ids_df = nodes_df.select(
        "ent_entidad", col("ent_tipo").alias("reached"), "final_ent_id"
    )
    remapped_df = lookup_join(terminals_df, entity_ids_df, ["ent_entidad", "reached"])
    unchanged_df = nodes_df.filter(col("successor").isNull())
    unchanged_df = unchanged_df.withColumns(
        {"reached": col("ent_tipo"), "hops": lit(0)}
    )
    outcome = (
        when(col("reached").isNull(), "cycle")
        .when(col("final_ent_id").isNull(), "dangling")
        .otherwise("resolved")
    )
    return remapped_df.union(unchanged_df.select(*remapped_df.columns)).select(
        *node_key,
        outcome.alias("outcome"),
        col("reached").alias("final_tipo"),
        col("hops").cast("int"),
        "final_ent_id",
    )


def form_partition_scan(
    spark: SparkSession, data_dir: str, cut_date: date = date(2024, 9, 30)
) -> DataFrame:
    """Summarize each entity's filings for one cut date, reading only that date's partitions."""
    tables = Tables(spark, data_dir)
    table_dir = create_work_dir(spark, "accepted") / "form_rows"
    form_table = StoredTable.copy_of(
        tables["form_rows"], table_dir, "fecha_corte", "codigo_formato"
    )
    return summarize_filings_by_entity(
        form_table.read([(cut_date,)]), tables["entities"]
    )


def form_latest_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the forms for loading, keeping only each submission's latest transmission."""
    return get_latest_transmissions(Tables(spark, data_dir)["form_rows"])


def form_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate line keys within a submission, which cause facts to fan out."""
    return find_duplicate_lines(Tables(spark, data_dir)["form_rows"])


def form_missing_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months in which an entity failed to file a form that it had filed before."""
    return find_missing_submissions(Tables(spark, data_dir)["form_rows"])


def entity_homologation_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the type under which each entity currently files."""
    return resolve_homologation_chains(Tables(spark, data_dir)["entities"])

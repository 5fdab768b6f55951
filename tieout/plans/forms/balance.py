"""Reconcile reported cells with the facts that the load produces from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tieout.functions.logic import all_of, all_not_null
from tieout.functions.values import is_number, packed_date
from tieout.operators.joins import lookup_join
from tieout.operators.unpivot import value_columns
from tieout.plans.forms import ENTITY_KEY, SUBMISSION_KEY
from tieout.plans.forms.layout import resolved_cells, with_entity_id
from tieout.plans.forms.typed_facts import (
    DATA_TYPES,
    DATE_TYPE,
    SUBMISSION_LINE_KEY,
    fact_values,
    opening_date,
    is_reported_date,
)
from tieout.sizing import spread
from tieout.sources.tables import Tables


def count_rejected_cells(df: DataFrame) -> Column:
    """Count the non-null, non-numeric cells in each row."""
    return array_size(F.filter(_cell_texts(df), lambda text: ~is_number(text)))


def _cell_texts(df: DataFrame) -> Column:
    return array(*(col(name).cast("string") for name in value_columns(df)))


def _count_entity_listings(tables: Mapping[str, DataFrame]) -> DataFrame:
    key_columns = (
        col(column).alias(name)
        for column, name in zip(("ent_tipo", "ent_entidad"), ENTITY_KEY)
    )
    return tables["entities"].groupBy(*key_columns).agg(count("*").alias("listings"))


def _resolve_all_cells(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``resolved_cells``, including the cells dropped for having no form version.

    ``copies`` is the number of cells each row represents in the load. ``listings`` is the number
    of matching rows in the entity table, or null if there are none.
    """
    cells_df = resolved_cells(
        lookup_join(df, _count_entity_listings(tables), ENTITY_KEY),
        tables,
        keep_unversioned=True,
    )
    n_copies = when(col("for_id").isNotNull(), col("listings"))
    return cells_df.withColumn("copies", coalesce(n_copies, lit(1)))


def count_cell_outcomes(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, rejected, dropped, loaded and duplicated cells per submission."""
    n_columns = len(value_columns(df))
    n_non_null = array_size(array_compact(_cell_texts(df)))
    source_counts_df = df.groupBy(*SUBMISSION_KEY).agg(
        count("*").alias("n_rows"),
        F.sum(n_columns - n_non_null).alias("n_null"),
        F.sum(count_rejected_cells(df)).alias("n_rejected"),
    )
    n_cells = n_columns * col("n_rows") - col("n_null") - col("n_rejected")
    return (
        source_counts_df.withColumn("n_cells", n_cells)
        .join(count_expected_facts(df, tables), list(SUBMISSION_KEY), "left")
        .fillna(0, ["n_dropped", "n_facts", "n_valueless"])
        .withColumn("n_extra", col("n_facts") - col("n_cells") + col("n_dropped"))
    )


def count_expected_facts(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count dropped cells, facts and facts without a value per submission with a numeric cell.

    A cell fans out to one fact per row sharing its line key. The fan-out is computed by
    multiplying counts, so the join is never materialized. Cells are aggregated map-side, and only
    the counts per line key are shuffled.
    """
    has_version = col("for_id").isNotNull()
    is_date = coalesce(is_reported_date(), lit(False))
    is_untyped = all_of(value.isNull() for value in fact_values(lit(None)).values())
    cell_flags = {
        "dropped": ~has_version,
        "loaded": has_version,
        "dates": has_version & is_date,
        "untyped": has_version & ~is_date & is_untyped,
    }
    row_flags = {"partners": lit(True), "undated": opening_date().isNull()}
    cells_df = resolved_cells(df, tables, keep_unversioned=True).withColumns(cell_flags)
    line_counts_df = (
        cells_df.select(*SUBMISSION_LINE_KEY, *cell_flags)
        .unionByName(
            df.withColumns(row_flags).select(*SUBMISSION_LINE_KEY, *row_flags),
            allowMissingColumns=True,
        )
        .groupBy(*SUBMISSION_LINE_KEY)
        .agg(*(count_if(name).alias(name) for name in cell_flags | row_flags))
        .filter("dropped + loaded > 0")
    )
    # A row with a null in its line key has no match, and yields facts as if it had one undated match.
    n_matches, n_undated = (
        when(all_not_null(SUBMISSION_LINE_KEY), col(name)).otherwise(1)
        for name in row_flags
    )
    counts_df = line_counts_df.groupBy(*SUBMISSION_KEY).agg(
        F.sum("dropped").alias("n_dropped"),
        F.sum(col("loaded") * n_matches).alias("n_facts"),
        F.sum(col("dates") * n_undated + col("untyped") * n_matches).alias(
            "n_valueless"
        ),
    )
    n_copies = coalesce("listings", lit(1))
    scaled_counts = {name: col(name) * n_copies for name in ("n_facts", "n_valueless")}
    return (
        lookup_join(counts_df, _count_entity_listings(tables), ENTITY_KEY)
        .withColumns(scaled_counts)
        .drop("listings")
    )


def find_unresolved_codes(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find codes that fail a dimension lookup, with cell and entity counts per form and cut date."""
    has_version, has_entity, has_column, has_unit, has_line = (
        col(name).isNotNull()
        for name in ("for_id", "listings", "col_id", "uca_id", "rgl_id")
    )
    has_type = coalesce(col("tipdat_nombre").isin(*DATA_TYPES), lit(False))

    def build_lookup_failure(
        kind: str, condition: Column, *code_columns: str
    ) -> Column:
        padded_codes = [*code_columns, lit(None), lit(None)][:2]
        failure = struct(lit(kind), *padded_codes)
        return when(
            condition,
            failure.cast("struct<missing: string, code_a: bigint, code_b: bigint>"),
        )

    lookup_failures = array(
        build_lookup_failure("version", ~has_version),
        build_lookup_failure("entity", has_version & ~has_entity, *ENTITY_KEY),
        build_lookup_failure("column", has_version & ~has_column, "numero_columna"),
        build_lookup_failure("unit", has_version & ~has_unit, "cod_unidad_captura"),
        build_lookup_failure(
            "line", has_unit & ~has_line, "cod_unidad_captura", "cod_subcuenta"
        ),
        build_lookup_failure(
            "type",
            has_unit & has_column & ~has_type,
            "cod_unidad_captura",
            "numero_columna",
        ),
    )
    return (
        _resolve_all_cells(df, tables)
        .filter(~(has_entity & has_line & has_type))
        .select(*SUBMISSION_KEY, "copies", inline(lookup_failures))
        .filter(col("missing").isNotNull())
        .groupBy("codigo_formato", "fecha_corte", "missing", "code_a", "code_b")
        .agg(
            F.sum("copies").alias("n_cells"),
            count_distinct(*ENTITY_KEY).alias("n_entities"),
        )
    )


def audit_dates(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count zero, valid and invalid dates per form, cut date and date column.

    ``n_overridden`` counts the valid dates that the load replaces with the row's opening date.
    """
    cell_date = col("own_date")
    is_zero = F.abs("valor") < 1
    enriched_df = with_entity_id(df, tables["entities"])
    return (
        resolved_cells(enriched_df.withColumn("opened", opening_date()), tables)
        .filter(col("tipdat_nombre") == DATE_TYPE)
        .withColumn("own_date", packed_date(col("valor")))
        .groupBy("codigo_formato", "fecha_corte", "numero_columna")
        .agg(
            count("*").alias("n_cells"),
            count_if(is_zero).alias("n_zero"),
            count(cell_date).alias("n_valid"),
            count_if(~is_zero & cell_date.isNull()).alias("n_invalid"),
            count_if(cell_date > col("fecha_corte")).alias("n_future"),
            count_if(
                cell_date.isNotNull() & ~cell_date.eqNullSafe(col("opened"))
            ).alias("n_overridden"),
            F.min(cell_date).alias("min_date"),
            F.max(cell_date).alias("max_date"),
        )
    )


def form_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cell counts by load outcome for each submission."""
    tables = Tables(spark, data_dir)
    return count_cell_outcomes(spread(tables["form_rows"]), tables)


def form_unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported codes that have no match in the dimension tables."""
    tables = Tables(spark, data_dir)
    return find_unresolved_codes(spread(tables["form_rows"]), tables)


def form_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reported dates and count those that the load would store incorrectly."""
    tables = Tables(spark, data_dir)
    return audit_dates(spread(tables["form_rows"]), tables)

"""Join two versions of a dataset on their keys and assign each row one of four labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    when,
)

from tieout.functions.aggregates import sum_if
from tieout.functions.logic import all_of, any_of, is_blank
from tieout.functions.values import CENT, TOTAL_TYPE, zero_if_null
from tieout.operators.joins import pair_rows

# Label values as written to the result tables.
CORRECT = "correcto"
INCONSISTENT = "inconsistencia"
MISSING = "faltante"
SURPLUS = "sobrante"
LABELS = (CORRECT, INCONSISTENT, MISSING, SURPLUS)

TOLERANCE = Decimal("0.10")
TARGET_SUFFIX = "_az"


@dataclass(frozen=True)
class Comparison:
    """Configuration for comparing the columns that source and target share by name.

    ``row_ids`` lists the id columns of either side, if any.
    """

    keys: tuple[str, ...]
    measures: tuple[str, ...]
    cut_date: str = "fecha_corte"
    tolerance: Decimal = TOLERANCE
    row_ids: tuple[str, ...] = ()

    @property
    def pairing_key(self) -> tuple[str, ...]:
        """The join key columns: the cutoff date followed by ``keys``."""
        return (self.cut_date, *self.keys)

    @property
    def values(self) -> tuple[str, ...]:
        """All compared columns except the cutoff date."""
        return (*self.keys, *self.measures)


def of_target(name: str) -> Column:
    """Return the target's version of a shared column after the join."""
    return col(f"{name}{TARGET_SUFFIX}")


def coalesce_sides(*names: str) -> list[Column]:
    """Coalesce each source column with its target counterpart, preferring the source value."""
    return [coalesce(name, of_target(name)).alias(name) for name in names]


def is_break() -> Column:
    """Check whether a row is a reconciliation break, i.e. has a label other than correct."""
    return col("estado") != CORRECT


def is_matched() -> Column:
    """Check whether a row from ``join_sides`` is present in both source and target."""
    return col("in_source") & col("in_target")


def is_within_tolerance(
    left: Column | str, right: Column | str, tolerance: Decimal = TOLERANCE
) -> Column:
    """Check whether two amounts differ by at most ``tolerance``, treating null as 0."""
    return F.abs(zero_if_null(left) - zero_if_null(right)) <= lit(tolerance)


def difference(measure: str) -> Column:
    """Return source minus target for a measure, treating null as 0."""
    return (zero_if_null(measure) - zero_if_null(of_target(measure))).cast(TOTAL_TYPE)


def join_sides(
    source_df: DataFrame,
    target_df: DataFrame,
    comparison: Comparison,
    how: str = "full",
    balanced: bool = False,
) -> DataFrame:
    """Join source and target on the pairing key, keeping unmatched rows by default.

    Null keys never match, and duplicate keys produce every combination. Shared columns keep their
    name for the source and get the ``_az`` suffix for the target. ``in_source`` and ``in_target``
    flag which sides are present. ``balanced`` is passed to ``pair_rows``.
    """
    join_keys = comparison.pairing_key
    joined_df = pair_rows(
        source_df.withColumn("in_source", lit(True)),
        _add_target_suffix(target_df, source_df, join_keys).withColumn(
            "in_target", lit(True)
        ),
        join_keys,
        how,
        suffix=TARGET_SUFFIX,
        row_ids=comparison.row_ids,
        balanced=balanced,
    )
    return joined_df.fillna(False, ["in_source", "in_target"])


def join_within_tolerance(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    comparison: Comparison,
) -> DataFrame:
    """Join rows with equal ``keys`` and measures within tolerance, naming columns as in ``join_sides``.

    Measures are bucketed into cells about twice as wide as the tolerance, and each source row only
    probes the cells its tolerance range overlaps. A row is therefore only compared with rows of
    similar amounts, however many share its key.
    """
    tolerance = lit(comparison.tolerance)
    cell_width = lit(2 * comparison.tolerance + CENT)

    def get_cell(value: Column) -> Column:
        return (value - pmod(value, cell_width)).cast(TOTAL_TYPE)

    cell_cols = {
        f"_{measure}_cell": zero_if_null(measure) for measure in comparison.measures
    }
    target_df = target_df.withColumns(
        {name: get_cell(value) for name, value in cell_cols.items()}
    )
    target_df = _add_target_suffix(target_df, source_df, keys)
    for name, value in cell_cols.items():
        candidate_cells = array_distinct(
            array(get_cell(value - tolerance), get_cell(value + tolerance))
        )
        source_df = source_df.withColumn(name, explode(candidate_cells))
    join_options = {"suffix": TARGET_SUFFIX, "row_ids": comparison.row_ids}
    candidates_df = pair_rows(
        source_df, target_df, [*keys, *cell_cols], "inner", **join_options
    )
    matched_df = candidates_df.filter(measures_within_tolerance(comparison))
    return matched_df.drop(
        *cell_cols, *(f"{name}{TARGET_SUFFIX}" for name in cell_cols)
    )


def _add_target_suffix(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    shared_cols = [
        name
        for name in target_df.columns
        if name in source_df.columns and name not in keys
    ]
    return target_df.withColumnsRenamed(
        {name: f"{name}{TARGET_SUFFIX}" for name in shared_cols}
    )


def label(comparison: Comparison) -> Column:
    """Label a row from ``join_sides``: correct if matched with all measures within tolerance."""
    is_correct = is_matched() & measures_within_tolerance(comparison)
    return when(is_correct, CORRECT).otherwise(break_label(comparison))


def break_label(comparison: Comparison) -> Column:
    """Label a reconciliation break using the first rule that applies.

    * missing: all target values other than the cutoff date are null or blank;
    * surplus: the target has a value that the source lacks, which can also apply to a matched row;
    * inconsistent: any other case.
    """

    def is_missing(value: Column, name: str) -> Column:
        return value.isNull() if name in comparison.measures else is_blank(value)

    compared_cols = comparison.values
    is_target_empty = all_of(
        is_missing(of_target(name), name) for name in compared_cols
    )
    only_in_target = any_of(
        of_target(c).isNotNull() & is_missing(col(c), c) for c in compared_cols
    )
    return (
        when(is_target_empty, MISSING)
        .when(only_in_target, SURPLUS)
        .otherwise(INCONSISTENT)
    )


def measures_within_tolerance(comparison: Comparison) -> Column:
    """Check whether all measures of a joined row are within tolerance."""
    return all_of(
        is_within_tolerance(m, of_target(m), comparison.tolerance)
        for m in comparison.measures
    )


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    comparison: Comparison,
    how: str = "full",
) -> DataFrame:
    """Join source and target with ``join_sides`` and add each row's label as ``estado``."""
    return join_sides(source_df, target_df, comparison, how).withColumn(
        "estado", label(comparison)
    )


def reconcile_unmatched(
    source_df: DataFrame, target_df: DataFrame, comparison: Comparison
) -> DataFrame:
    """Label rows known to be unmatched as ``reconcile`` would, but without a join."""
    unioned_df = source_df.unionByName(
        _add_target_suffix(target_df, source_df), allowMissingColumns=True
    )
    return unioned_df.withColumn("estado", break_label(comparison))


def label_counts(weight_col: str | None = None) -> list[Column]:
    """Return aggregate expressions that count rows, or sum ``weight_col``, per label in ``estado``."""
    weight = col(weight_col) if weight_col else lit(1)
    return [sum_if(col("estado") == name, weight).alias(f"n_{name}") for name in LABELS]

"""Count the pairs that match within a tolerance of any size, without enumerating them.

Each source row defines a multidimensional range query around its measures. For the first measure,
the count is the difference of two running totals over the sorted targets. For each additional
measure, the range is decomposed into aligned cells of 1, 2, 4, ... cents (dyadic intervals), at
most two per size, each with its own running total. The cost per row therefore depends on the
logarithm of the tolerance rather than on the number of matching rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    flatten,
    lit,
    pmod,
    transform,
    when,
)

from tieout.functions.values import AMOUNT_TYPE, CENT, TOTAL_TYPE, zero_if_null
from tieout.operators.joins import lookup_join
from tieout.operators.ranking import add_running_totals
from tieout.operators.reconcile import TARGET_SUFFIX, Comparison
from tieout.sources.scratch import materialize

# Sort order for events with the same amount: lower bounds, then targets, then upper bounds.
_LOW_END, _TARGET, _HIGH_END = -1, 0, 1


def count_pairs_within_tolerance(
    source_df: DataFrame,
    target_df: DataFrame,
    comparison: Comparison,
    tolerances: Sequence[Decimal],
) -> DataFrame:
    """Count matching pairs as ``weight`` per key, ``kind``, ``kind_az`` and ``tolerance``.

    Each input has deduplicated rows with their ``kind`` and their row count in ``copies``.
    Tolerances must be whole cents.
    """
    keys, (first_measure, *other_measures) = comparison.pairing_key, comparison.measures
    target_kind = f"kind{TARGET_SUFFIX}"
    target_df = target_df.withColumnRenamed("kind", target_kind)
    cell_sizes = [
        CENT * 2**level
        for level in range(int(2 * max(tolerances) / CENT + 1).bit_length())
    ]
    cell_keys = (*keys, *(f"{measure}_cell" for measure in other_measures))
    tolerance = col("tolerance")

    # Compute cells on distinct values, so rows are only replicated to cells that both sides use.
    probe_df = source_df.select(*keys, *other_measures).distinct()
    probe_df = probe_df.withColumn("tolerance", explode(_amount_array(tolerances)))
    index_df = target_df.select(*keys, *other_measures, target_kind).distinct()
    for measure in other_measures:
        value, cell_col = zero_if_null(measure), f"{measure}_cell"
        covering_cells = _decompose_range(
            value - tolerance, value + tolerance + lit(CENT), cell_sizes
        )
        probe_df = probe_df.withColumn(cell_col, explode(covering_cells))
        containing_cells = transform(
            _amount_array(cell_sizes),
            lambda size: _cell(value - pmod(value, size), size),
        )
        index_df = index_df.withColumn(cell_col, explode(containing_cells))
    probe_df = materialize(
        lookup_join(
            probe_df,
            index_df.select(*cell_keys, target_kind).distinct(),
            cell_keys,
            "inner",
        )
    )
    index_df = lookup_join(
        index_df, probe_df.select(*cell_keys).distinct(), cell_keys, "semi"
    )

    bounds_df = lookup_join(
        source_df, probe_df, [*keys, *other_measures], "inner", nulls_match=True
    )
    bounds_df = bounds_df.withColumn("role", explode(lit([_LOW_END, _HIGH_END])))
    points_df = lookup_join(
        target_df,
        index_df,
        [*keys, *other_measures, target_kind],
        "inner",
        nulls_match=True,
    )
    events_df = bounds_df.unionByName(
        points_df.withColumn("role", lit(_TARGET)), allowMissingColumns=True
    )
    role, row_count = col("role"), col("copies")
    totals_df = add_running_totals(
        materialize(
            events_df.withColumn(
                "amount", zero_if_null(first_measure) + role * zero_if_null(tolerance)
            )
        ),
        [*cell_keys, target_kind],
        ["amount", "role", "tolerance", *comparison.measures],
        targets_so_far=when(role == _TARGET, row_count).otherwise(0),
    )
    pair_count = F.sum(
        role * row_count.cast("decimal(19,0)") * col("targets_so_far")
    ).cast("bigint")
    grouped_bounds = totals_df.filter(role != _TARGET).groupBy(
        *keys, "kind", target_kind, "tolerance"
    )
    return grouped_bounds.agg(pair_count.alias("weight"))


def _amount_array(values: Sequence[Decimal]) -> Column:
    return array(*(lit(value).cast(AMOUNT_TYPE) for value in values))


def _cell(start: Column, size: Column) -> Column:
    """Return the unique id of an aligned cell: the sum of its two bounds."""
    return (start + start + size).cast(TOTAL_TYPE)


def _decompose_range(
    start: Column, stop: Column, cell_sizes: Sequence[Decimal]
) -> Column:
    """Decompose a range into the fewest aligned cells: those not inside a larger cell in the range."""

    def get_boundary_cells(size: Column) -> Column:
        low = start + pmod(-start, size)
        high = stop - pmod(stop, size)
        return array(
            when((low < high) & (pmod(low, size + size) != 0), _cell(low, size)),
            when(
                (low < high) & (pmod(high, size + size) != 0), _cell(high - size, size)
            ),
        )

    return array_compact(
        flatten(transform(_amount_array(cell_sizes), get_boundary_cells))
    )

"""Find selected row pairs for a hot key without computing its full Cartesian product.

Both functions require a comparison that defines ``row_ids`` for both sides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    desc_nulls_last,
    struct,
    transform,
    when,
)

from tieout.functions.logic import all_of
from tieout.functions.values import CENT, zero_if_null
from tieout.operators.joins import lookup_join, pair_rows
from tieout.operators.ranking import get_top_n_per_group
from tieout.operators.reconcile import (
    Comparison,
    is_within_tolerance,
    measures_within_tolerance,
    of_target,
    join_sides,
)
from tieout.operators.sides import LEFT, RIGHT
from tieout.operators.skew import split_sides_by_hot_keys
from tieout.sources.scratch import materialize


def get_top_break_source_rows(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    amount_col: str,
    n: int,
) -> DataFrame:
    """Return ``n`` source rows per key whose pairs include its top ``n`` breaks in ``amount_col``.

    Rows are ranked by their own largest break, with ties broken by id. That break is against the
    minimum or maximum target amount, unless both are within tolerance. In that case the target has
    few distinct amounts, and the min and max of the other measures show which of them break.
    """
    key = comparison.pairing_key
    amount = col("amount")
    min_max_aggs = [
        (measure, agg) for measure in comparison.measures for agg in (F.min, F.max)
    ]
    bounds = array(
        *(agg(zero_if_null(measure)) for measure, agg in min_max_aggs)
    ).alias("ends")
    amounts = materialize(
        target.groupBy(*key, zero_if_null(amount_col).alias("amount")).agg(bounds)
    )
    lowest = get_top_n_per_group(
        amounts, key, [amount], int(2 * comparison.tolerance / CENT) + 1, "place"
    )
    candidates = lowest.union(
        get_top_n_per_group(amounts, key, [amount.desc()], 1, "place")
    )
    summaries = candidates.groupBy(*key).agg(
        collect_list(struct(amount, "ends")).alias("others")
    )

    def break_size(candidate: Column) -> Column:
        tolerance_checks = (
            is_within_tolerance(measure, candidate["ends"][i], comparison.tolerance)
            for i, (measure, _) in enumerate(min_max_aggs)
        )
        return when(
            ~all_of(tolerance_checks),
            F.abs(zero_if_null(amount_col) - candidate["amount"]),
        )

    unmatched_break = when(col("others").isNull(), F.abs(zero_if_null(amount_col)))
    max_break = unmatched_break.otherwise(
        array_max(transform("others", break_size))
    ).alias("largest")
    scored = lookup_join(source, summaries, key).select(*source.columns, max_break)
    order = [desc_nulls_last("largest"), comparison.row_ids[LEFT]]
    return materialize(
        get_top_n_per_group(scored, key, order, n, "place").select(*source.columns)
    )


def find_mismatched_pairs(
    source: DataFrame, target: DataFrame, comparison: Comparison
) -> DataFrame:
    """The ids and measures of the pairs in which some measure is beyond the tolerance.

    A hot key's source rows first meet only the target's distinct measures, and then the copies of
    those that they disagree with.
    """
    key = comparison.pairing_key
    measures = comparison.measures
    output_cols = [*comparison.row_ids, *measures, *map(of_target, measures)]
    is_mismatch = ~measures_within_tolerance(comparison)

    def get_mismatches(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            join_sides(left, right, comparison, "inner", balanced=True)
            .filter(is_mismatch)
            .select(*output_cols)
        )

    regular_sides, hot_sides = split_sides_by_hot_keys(
        [source, target], key, comparison.row_ids
    )
    if hot_sides is None:
        return get_mismatches(*regular_sides)
    hot_source, hot_target = hot_sides
    hot_target = materialize(hot_target.withColumn("values", struct(*measures)))
    distinct_values = hot_target.select(*key, *measures, "values").distinct()
    mismatches = materialize(
        join_sides(hot_source, distinct_values, comparison, "inner").filter(is_mismatch)
    )
    target_ids = hot_target.select(*key, "values", comparison.row_ids[RIGHT])
    return get_mismatches(*regular_sides).union(
        pair_rows(mismatches, target_ids, [*key, "values"], "inner").select(
            *output_cols
        )
    )

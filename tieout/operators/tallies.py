"""Aggregate reconciliation results without materializing the cross product of a hot key.

A key with a million rows on each side joins to a trillion pairs. Reports need only their labels,
counts and amounts, which can be computed by sorting the two million input rows:

* The label of a pair outside the tolerance depends only on which measures are null. Rows with the
  same null pattern share a ``kind``, and two kinds' pair count is the product of their row counts.
* Each distinct row has few pairs within the tolerance, so these are joined explicitly and
  subtracted from that product. Wide tolerances yield too many for this, so
  ``aggregate_pairs_by_tolerance`` uses range counts instead.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    negative,
    struct,
    when,
)

from tieout.functions.aggregates import sums
from tieout.functions.values import AMOUNT_TYPE, CENT, zero_if_null
from tieout.operators.joins import lookup_join
from tieout.operators.range_counts import count_pairs_within_tolerance
from tieout.operators.ranking import add_running_totals
from tieout.operators.reconcile import (
    CORRECT,
    TARGET_SUFFIX,
    Comparison,
    break_label,
    difference,
    coalesce_sides,
    is_matched,
    label,
    of_target,
    join_sides,
    join_within_tolerance,
    reconcile_unmatched,
)
from tieout.operators.sides import LEFT, RIGHT, is_from_side, union_sides
from tieout.operators.skew import split_sides_by_hot_keys
from tieout.sources.scratch import materialize

_METRIC_COLUMNS = ("weight", "net", "gross")
_KIND_COLUMNS = ("kind", f"kind{TARGET_SUFFIX}")


def aggregate_pairs(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    amount_column: str,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Return rows that each represent ``weight`` reconciled rows with the same key and ``estado``.

    ``net`` sums their differences in ``amount_column``, and ``gross`` the absolute differences.
    ``flags`` are low-cardinality columns present on both sides, returned as in ``join_sides``.
    """
    regular_sides, hot_sides = _split_comparison_by_hot_keys(source, target, comparison)
    regular_pairs = _aggregate_pairs_via_join(
        *regular_sides, comparison, amount_column, flags
    )
    if hot_sides is None:
        return regular_pairs
    return regular_pairs.unionByName(
        aggregate_hot_key_pairs(*hot_sides, comparison, amount_column, flags)
    )


def aggregate_hot_key_pairs(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    amount_column: str,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute ``aggregate_pairs`` for rows whose keys are known to be hot."""
    pair_counts = _count_pairs(
        _count_distinct_rows(source, target, comparison, flags),
        comparison,
        amount_column,
    )
    return _select_aggregate_columns(
        _to_pair_schema(pair_counts, comparison.pairing_key), comparison, flags
    )


def aggregate_pairs_by_tolerance(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    tolerances: Sequence[Decimal],
) -> DataFrame:
    """Return weighted rows per key for counting reconciled rows under several tolerances.

    Summing ``weight`` by ``label_for_tolerance`` gives the counts for any of the tolerances. All
    pairs of a hot key are first counted as breaks. Those within a tolerance are then added at that
    tolerance and subtracted again at the next one.
    """
    key = comparison.pairing_key
    output_columns = (*comparison.pairing_key, "break_label", "gap", "weight")
    regular_sides, hot_sides = _split_comparison_by_hot_keys(source, target, comparison)
    regular_pairs = _aggregate_pairs_via_join(
        *regular_sides, comparison, comparison.measures[0]
    ).select(*output_columns)
    if hot_sides is None:
        return regular_pairs

    distinct_rows = _count_distinct_rows(*hot_sides, comparison)
    sides = [
        distinct_rows.filter(is_from_side(side)).drop("side") for side in (LEFT, RIGHT)
    ]
    kind_counts = (
        side.groupBy(*key, *_measure_null_markers(comparison)).agg(*sums("copies"))
        for side in sides
    )
    pair_count = coalesce("copies", lit(1)) * coalesce(of_target("copies"), lit(1))
    all_pairs = join_sides(*kind_counts, comparison, balanced=True).withColumn(
        "weight", pair_count
    )

    thresholds = sorted({tolerance // CENT * CENT for tolerance in tolerances})
    within_tolerance = _to_pair_schema(
        count_pairs_within_tolerance(*sides, comparison, thresholds), key
    )
    threshold_array = array(
        *(lit(threshold).cast(AMOUNT_TYPE) for threshold in thresholds)
    )
    within_tolerance = within_tolerance.withColumnRenamed("weight", "n").withColumn(
        "next",
        array_min(
            F.filter(threshold_array, lambda threshold: threshold > col("tolerance"))
        ),
    )
    adjustments = within_tolerance.selectExpr(
        "*", "stack(2, tolerance, n, next, -n) AS (gap, weight)"
    )
    weighted_pairs = adjustments.unionByName(all_pairs, allowMissingColumns=True)
    hot_pairs = weighted_pairs.select(
        *coalesce_sides(*key), break_label(comparison), "gap", "weight"
    )
    return regular_pairs.union(hot_pairs)


def aggregate_pairs_by_row(
    source: DataFrame, target: DataFrame, comparison: Comparison
) -> DataFrame:
    """Count reconciled rows by label for each source row and each unmatched target row.

    The output columns are ``side``, ``id``, the cut date, ``estado`` and the count as ``weight``.
    The result does not depend on which keys are treated as hot.
    """
    key = comparison.pairing_key
    id_columns = comparison.row_ids

    def select_weighted_rows(
        pairs: DataFrame, status: Column, weight: Column
    ) -> DataFrame:
        return pairs.select(
            when(col(id_columns[LEFT]).isNotNull(), LEFT)
            .otherwise(RIGHT)
            .alias("side"),
            coalesce(*(name for name in id_columns if name in pairs.columns)).alias(
                "id"
            ),
            *coalesce_sides(comparison.cut_date),
            status.alias("estado"),
            weight.cast("bigint").alias("weight"),
        )

    regular_sides, hot_sides = _split_comparison_by_hot_keys(source, target, comparison)
    weighted_rows = select_weighted_rows(
        join_sides(*regular_sides, comparison, balanced=True), label(comparison), lit(1)
    )
    if hot_sides is not None:
        hot_source, hot_target = map(materialize, hot_sides)
        n_targets = col("count")
        break_status = break_label(comparison)
        distinct_targets = materialize(
            hot_target.groupBy(*key, *comparison.measures).count()
        )
        kind_counts = materialize(
            distinct_targets.groupBy(*key, *_measure_null_markers(comparison)).agg(
                *sums("count")
            )
        )
        within_tolerance = join_within_tolerance(
            hot_source, distinct_targets, key, comparison
        )
        within_tolerance = within_tolerance.withColumn("sign", explode(lit([1, -1])))
        adjusted_status = when(col("sign") == 1, CORRECT).otherwise(break_status)
        unmatched_targets = lookup_join(
            hot_target, hot_source.select(*key).distinct(), key, "anti"
        )
        for contribution in (
            (
                join_sides(hot_source, kind_counts, comparison, "left"),
                break_status,
                coalesce(n_targets, lit(1)),
            ),
            (within_tolerance, adjusted_status, col("sign") * n_targets),
            (
                reconcile_unmatched(hot_source.limit(0), unmatched_targets, comparison),
                break_status,
                lit(1),
            ),
        ):
            weighted_rows = weighted_rows.union(select_weighted_rows(*contribution))
    return (
        weighted_rows.groupBy(*weighted_rows.columns[:-1])
        .agg(*sums("weight"))
        .filter("weight > 0")
    )


def label_for_tolerance(tolerance: Decimal) -> Column:
    """Return the label of an ``aggregate_pairs`` row under the given tolerance."""
    return when(col("gap") <= lit(tolerance), CORRECT).otherwise(col("break_label"))


def _split_comparison_by_hot_keys(
    source: DataFrame, target: DataFrame, comparison: Comparison
) -> tuple[Sequence[DataFrame], Sequence[DataFrame] | None]:
    return split_sides_by_hot_keys(
        [source, target], comparison.pairing_key, comparison.row_ids
    )


def _aggregate_pairs_via_join(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    amount_column: str,
    flags: Sequence[str] = (),
) -> DataFrame:
    pairs = join_sides(source, target, comparison, balanced=True)
    gap = when(is_matched(), _max_abs_difference(comparison))
    return _select_aggregate_columns(
        pairs.withColumns({"gap": gap, **_metric_expressions(amount_column, lit(1))}),
        comparison,
        flags,
    )


def _select_aggregate_columns(
    pairs: DataFrame, comparison: Comparison, flags: Sequence[str]
) -> DataFrame:
    return pairs.select(
        *coalesce_sides(*comparison.pairing_key),
        *(column for flag in flags for column in (col(flag), of_target(flag))),
        break_label(comparison).alias("break_label"),
        "gap",
        *_METRIC_COLUMNS,
    ).withColumn("estado", label_for_tolerance(comparison.tolerance))


def _measure_null_markers(comparison: Comparison) -> list[Column]:
    """Return one marker per measure: null if the measure is null, otherwise 0."""
    return [when(col(name).isNotNull(), 0).alias(name) for name in comparison.measures]


def _max_abs_difference(comparison: Comparison) -> Column:
    return greatest(
        lit(0), *(F.abs(difference(measure)) for measure in comparison.measures)
    )


def _metric_expressions(amount_column: str, weight: Column) -> dict[str, Column]:
    net = difference(amount_column) * weight
    return {"weight": weight.cast("bigint"), "net": net, "gross": F.abs(net)}


def _count_distinct_rows(
    source: DataFrame,
    target: DataFrame,
    comparison: Comparison,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct rows of each side with their count (``copies``) and ``kind``."""
    compared_columns = [*comparison.pairing_key, *comparison.measures, *flags]
    return materialize(
        union_sides(source.select(*compared_columns), target.select(*compared_columns))
        .groupBy("side", *compared_columns)
        .agg(count("*").alias("copies"))
        .withColumn("kind", struct(*_measure_null_markers(comparison), *flags))
    )


def _count_pairs(
    distinct_rows: DataFrame, comparison: Comparison, amount_column: str
) -> DataFrame:
    """Aggregate pairs by key and both kinds, and also by ``gap`` if within the tolerance."""
    group_columns = [*comparison.pairing_key, *_KIND_COLUMNS]
    source, target = (
        distinct_rows.filter(is_from_side(side)) for side in (LEFT, RIGHT)
    )
    within_tolerance = (
        join_within_tolerance(source, target, comparison.pairing_key, comparison)
        .withColumns(
            _metric_expressions(amount_column, col("copies") * of_target("copies"))
        )
        .groupBy(*group_columns, _max_abs_difference(comparison).alias("gap"))
        .agg(*sums(*_METRIC_COLUMNS))
    )
    within_tolerance = materialize(within_tolerance)
    negated_metrics = within_tolerance.select(
        *group_columns, *(negative(name).alias(name) for name in _METRIC_COLUMNS)
    )
    breaks = (
        _compute_pair_contributions(distinct_rows, comparison, amount_column)
        .unionByName(negated_metrics)
        .groupBy(*group_columns)
        .agg(*sums(*_METRIC_COLUMNS))
        .filter(col("weight") > 0)
    )
    return within_tolerance.unionByName(breaks, allowMissingColumns=True)


def _compute_pair_contributions(
    distinct_rows: DataFrame, comparison: Comparison, amount_column: str
) -> DataFrame:
    """Compute each row's contribution to the pair metrics, per kind on the opposite side.

    In a sum of absolute differences, a value is added once for each smaller value it pairs with
    and subtracted once for each larger one. Its rank is therefore enough to compute its share.
    """
    key = comparison.pairing_key
    is_source = is_from_side(LEFT)
    amount = zero_if_null(amount_column)
    copies = col("copies")
    other_side_counts = distinct_rows.groupBy(
        *key,
        (LEFT + RIGHT - col("side")).alias("side"),
        col("kind").alias("other_kind"),
    ).agg(F.sum(copies).alias("n_others"))
    row_kind = col("kind")
    other_kind = col("other_kind")
    kinds = (
        when(is_source, row_kind).otherwise(other_kind),
        when(is_source, other_kind).otherwise(row_kind),
    )
    ranked = add_running_totals(
        lookup_join(
            distinct_rows, materialize(other_side_counts), [*key, "side"]
        ).withColumns(dict(zip(_KIND_COLUMNS, kinds))),
        [*key, *_KIND_COLUMNS],
        [amount, "side", *comparison.measures],
        sources_so_far=when(is_source, copies).otherwise(0),
        targets_so_far=when(is_source, 0).otherwise(copies),
    )
    is_unmatched = col("n_others").isNull()
    n_matches = coalesce("n_others", lit(1))
    n_smaller = when(is_source, col("targets_so_far")).otherwise(col("sources_so_far"))
    gross = when(is_unmatched, F.abs(amount)).otherwise(
        amount * (n_smaller - (n_matches - n_smaller))
    )
    return ranked.select(
        *key,
        *_KIND_COLUMNS,
        when(is_source | is_unmatched, copies * n_matches).otherwise(0).alias("weight"),
        (when(is_source, amount).otherwise(-amount) * copies * n_matches).alias("net"),
        (gross * copies).alias("gross"),
    )


def _to_pair_schema(pair_counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flatten both kind structs into ``join_sides`` columns so the label expressions apply."""
    side_columns = {}
    for kind_column, suffix in zip(_KIND_COLUMNS, ("", TARGET_SUFFIX)):
        is_present = col(kind_column).isNotNull()
        side_columns |= {name + suffix: when(is_present, col(name)) for name in key}
        side_columns |= {
            name + suffix: col(kind_column)[name]
            for name in pair_counts.schema[kind_column].dataType.names
        }
    return pair_counts.withColumns(side_columns)

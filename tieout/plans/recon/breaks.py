"""Triage and root-cause reports for breaks: the rows that fail reconciliation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lead,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_date,
    when,
    xxhash64,
)

from tieout.functions.aggregates import sum_if
from tieout.functions.values import month_index, ratio
from tieout.operators.copies import find_mismatched_pairs, get_top_break_source_rows
from tieout.operators.joins import lookup_join
from tieout.operators.ranking import get_top_n_per_group
from tieout.operators.reconcile import (
    CORRECT,
    LABELS,
    MISSING,
    SURPLUS,
    is_within_tolerance,
    difference,
    coalesce_sides,
    is_break,
    label,
    of_target,
    join_sides,
    reconcile,
    reconcile_unmatched,
)
from tieout.operators.sides import LEFT, RIGHT, is_from_side
from tieout.operators.skew import split_sides_by_hot_keys
from tieout.operators.tallies import (
    aggregate_pairs_by_row,
    aggregate_hot_key_pairs,
    aggregate_pairs,
)
from tieout.plans.recon.accounts import (
    ACCOUNT_KEY,
    ACCOUNT_COMPARISON,
    JOIN_KEY,
    MEASURES,
    aggregate_account_pairs,
    read_source_and_target,
)
from tieout.sources.scratch import materialize


def classify_error(source_value: Column, target_value: Column) -> Column:
    """Classify the type of error that explains a mismatch between source and target amounts."""
    return (
        when(source_value.isNull(), "source_null")
        .when(target_value.isNull(), "target_null")
        .when(source_value + target_value == 0, "sign")
        .when(
            (source_value == target_value * 1000)
            | (target_value == source_value * 1000),
            "scale",
        )
        .when(target_value == F.round(source_value, 0), "rounded")
        .otherwise("other")
    )


def find_measure_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per matched pair and out-of-tolerance measure, with the likely cause."""
    measure_structs = (
        struct(
            lit(measure).alias("measure"),
            col(measure).alias("source_value"),
            of_target(measure).alias("target_value"),
            difference(measure).alias("difference"),
        )
        for measure in MEASURES
    )
    source_value = col("source_value")
    target_value = col("target_value")
    return (
        find_mismatched_pairs(source, target, ACCOUNT_COMPARISON)
        .select("record_id", "row_id", inline(array(*measure_structs)))
        .filter(~is_within_tolerance(source_value, target_value))
        .withColumn("cause", classify_error(source_value, target_value))
    )


def get_top_breaks(source: DataFrame, target: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest differences per cut date and form, with their running share of the total.

    For hot keys, only the few source rows that could rank in the top ``count`` are joined, and
    the keys' contribution to the total is aggregated separately.
    """
    group_key = ("fecha_corte", "formato")
    output_columns = (
        "record_id",
        "row_id",
        "entidad",
        "cuenta",
        "estado",
        "diferencia",
    )
    abs_diff = F.abs("diferencia")

    def select_breaks(pairs: DataFrame) -> DataFrame:
        return (
            _with_status(pairs)
            .filter(is_break() & (abs_diff > 0))
            .select(*group_key, *output_columns)
        )

    regular_sides, hot_sides = split_sides_by_hot_keys(
        [source, target], JOIN_KEY, ACCOUNT_COMPARISON.row_ids
    )
    breaks = materialize(
        select_breaks(join_sides(*regular_sides, ACCOUNT_COMPARISON, balanced=True))
    )
    gross_diffs = breaks.select(*group_key, abs_diff.alias("gross"))
    if hot_sides is not None:
        hot_source, hot_target = map(materialize, hot_sides)
        candidates = get_top_break_source_rows(
            hot_source, hot_target, ACCOUNT_COMPARISON, "saldo", count
        )
        breaks = breaks.union(
            select_breaks(join_sides(candidates, hot_target, ACCOUNT_COMPARISON))
        )
        hot_totals = aggregate_hot_key_pairs(
            hot_source, hot_target, ACCOUNT_COMPARISON, "saldo"
        ).filter(is_break())
        gross_diffs = gross_diffs.union(hot_totals.select(*gross_diffs.columns))

    sort_order = [
        abs_diff.desc(),
        asc_nulls_last("record_id"),
        asc_nulls_last("row_id"),
    ]
    running_total = F.sum(abs_diff).over(
        Window.partitionBy(*group_key).orderBy("place")
    )
    top_breaks = get_top_n_per_group(
        breaks, group_key, sort_order, count, "place"
    ).withColumn("so_far", running_total)
    totals = gross_diffs.groupBy(*group_key).agg(F.sum("gross").alias("total"))
    return lookup_join(top_breaks, totals, group_key, nulls_match=True).select(
        *group_key,
        "place",
        *output_columns,
        ratio("so_far", "total").alias("running_share")
    )


def draw_audit_sample(
    source: DataFrame, target: DataFrame, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a seeded uniform sample of reconciled rows, stratified by cut date and status.

    Each reconciled row gets an exponentially distributed sort key, and the smallest keys are
    sampled. For the n rows that share a source row and status, the order statistics are cumulative
    sums of exponential spacings with rates n, n - 1, and so on, so only the count n is needed.
    Only the selected source rows are then joined, and a uniform hash picks which of their matches
    are sampled. Hot and regular keys are sampled in the same way.
    """
    stratum_key = ("fecha_corte", "estado")
    group_key = ("side", "id", "estado")
    id_columns = ACCOUNT_COMPARISON.row_ids
    pair_counts = materialize(
        aggregate_pairs_by_row(source, target, ACCOUNT_COMPARISON)
    )

    def draw_spacing(draw_index: Column) -> Column:
        return -log(_hash_uniform(seed, draw_index, *group_key)) / (
            col("weight") - draw_index
        )

    top_groups = get_top_n_per_group(
        pair_counts, stratum_key, [draw_spacing(lit(0)), *group_key], size, "place"
    )
    draw_indices = explode(sequence(lit(0), least("weight", lit(size)).cast("int") - 1))
    order_statistic = F.sum(draw_spacing(col("leg"))).over(
        Window.partitionBy(*group_key).orderBy("leg")
    )
    draws = top_groups.withColumn("leg", draw_indices).withColumn(
        "time", order_statistic
    )
    top_draws = get_top_n_per_group(
        draws, stratum_key, ["time", *group_key], size, "place"
    )
    sampled_groups = materialize(
        top_draws.groupBy(*group_key, "weight").agg(F.count("*").alias("n_drawn"))
    )

    sampled_source, unmatched_target = (
        lookup_join(
            df,
            sampled_groups.filter(is_from_side(side)).select(col("id").alias(name)),
            [name],
            "semi",
        )
        for df, side, name in zip((source, target), (LEFT, RIGHT), id_columns)
    )
    sampled_source = materialize(sampled_source)
    matched_target = materialize(
        lookup_join(
            target, sampled_source.select(*JOIN_KEY).distinct(), JOIN_KEY, "semi"
        )
    )
    columns = (
        *id_columns,
        *coalesce_sides("fecha_corte"),
        "estado",
        difference("saldo").alias("diferencia"),
    )
    reconciled = reconcile(
        sampled_source, matched_target, ACCOUNT_COMPARISON, "left"
    ).select(*columns, lit(LEFT).alias("side"))
    unmatched = reconcile_unmatched(
        sampled_source.limit(0), unmatched_target, ACCOUNT_COMPARISON
    ).select(*columns, lit(RIGHT))
    reconciled = reconciled.union(unmatched).withColumn("id", coalesce(*id_columns))
    # Prefilter on the random key to reduce the sort. The probability that too few rows fall
    # below this threshold is less than 1e-25.
    random_key = _hash_uniform(seed, lit(-1), *id_columns)
    threshold = (4 * col("n_drawn") + 64) / col("weight")
    candidates = lookup_join(reconciled, sampled_groups, group_key, "inner").filter(
        random_key <= threshold
    )
    sample = get_top_n_per_group(
        candidates, group_key, [random_key, *id_columns], size, "turn"
    ).filter("turn <= n_drawn")
    stratum_sizes = pair_counts.groupBy(*stratum_key).agg(
        F.sum("weight").alias("stratum_rows")
    )
    return lookup_join(
        sample.select(*id_columns, *stratum_key, "diferencia"),
        stratum_sizes,
        stratum_key,
        nulls_match=True,
    )


def _with_status(pairs: DataFrame) -> DataFrame:
    labelled = pairs.withColumns(
        {"estado": label(ACCOUNT_COMPARISON), "diferencia": difference("saldo")}
    )
    return labelled.withColumns(dict(zip(JOIN_KEY, coalesce_sides(*JOIN_KEY))))


def _hash_uniform(seed: int, draw_index: Column, *id_columns: str) -> Column:
    """Hash the seed, draw index and id columns to a deterministic uniform value in (0, 1]."""
    hash_inputs = (part for name in id_columns for part in (lit(name), col(name)))
    return (
        shiftrightunsigned(xxhash64(lit(seed), draw_index, *hash_inputs), 11) + 1
    ) / 2**53


def compute_break_ageing(source: DataFrame, target: DataFrame) -> DataFrame:
    """Find each account's streaks of consecutive months with a break (gaps and islands).

    Rows are pre-aggregated by month, so each window partition has at most one row per month.
    """
    break_date = when(is_break(), col("fecha_corte"))
    monthly = (
        aggregate_account_pairs(source, target)
        .dropna(subset=JOIN_KEY)
        .groupBy(*ACCOUNT_KEY, month_index("fecha_corte").alias("month"))
        .agg(
            F.min(break_date).alias("first_cut"),
            F.max(break_date).alias("last_cut"),
            sum_if(is_break(), "weight").alias("n_breaks"),
            sum_if(is_break(), "gross").alias("abs_diferencia"),
        )
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month")
    return (
        monthly.withColumn("is_latest", lead("month").over(account_window).isNull())
        .filter(col("n_breaks") > 0)
        .withColumn("stretch", col("month") - row_number().over(account_window))
        .groupBy(*ACCOUNT_KEY, "stretch")
        .agg(
            F.min("first_cut").alias("first_cut"),
            F.max("last_cut").alias("last_cut"),
            F.count("*").cast("int").alias("n_months"),
            F.sum("n_breaks").alias("n_breaks"),
            F.sum("abs_diferencia").alias("abs_diferencia"),
            bool_or("is_latest").alias("still_open"),
        )
        .drop("stretch")
    )


def diff_runs(source: DataFrame, target: DataFrame, earlier_run: date) -> DataFrame:
    """Return the keys whose statuses differ between an earlier run and a run on all data.

    The earlier run covers rows that arrived before ``earlier_run``. Both results are derived from
    a single matching pass. If a key has early rows on both sides, the earlier run contains only
    the pairs among those rows. Otherwise it contains the key's early rows as unmatched.
    """
    source = source.withColumn("early", to_date("extraido_en") < earlier_run)
    target = target.withColumn("early", to_date("cargado_en") < earlier_run)
    is_early_source = col("early")
    is_early_target = of_target("early")
    status = col("estado")
    # A target row with no values is labelled missing, whether or not it has a match.
    unmatched_status = when(
        is_early_source | (is_early_target & (status == MISSING)), MISSING
    )
    before = col("state_before")
    after = col("state_after")
    change_type = (
        when(before.isNull(), "new")
        .when(after == CORRECT, "fixed")
        .when(before == CORRECT, "broken")
        .otherwise("changed")
    )
    return (
        aggregate_pairs(source, target, ACCOUNT_COMPARISON, "saldo", flags=["early"])
        .groupBy(*JOIN_KEY)
        .agg(
            _label_set(when(is_early_source & is_early_target, status)).alias(
                "early_pairs"
            ),
            _label_set(unmatched_status.when(is_early_target, SURPLUS)).alias(
                "early_alone"
            ),
            _label_set(status).alias("state_after"),
        )
        .select(
            *JOIN_KEY,
            coalesce("early_pairs", "early_alone").alias("state_before"),
            after
        )
        .filter(~before.eqNullSafe(after))
        .withColumn("change", change_type)
    )


def _label_set(status: Column) -> Column:
    """Aggregate distinct statuses into a sorted, comma-separated string; null if there are none."""
    present_labels = (when(bool_or(status == name), name) for name in sorted(LABELS))
    return when(F.count(status) > 0, concat_ws(",", *present_labels))


def recon_measure_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mismatched measures of each matched pair, with the difference and error type."""
    return find_measure_differences(*read_source_and_target(spark, data_dir))


def recon_top_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten largest balance differences per cut date and form, for triage."""
    return get_top_breaks(*read_source_and_target(spark, data_dir))


def recon_audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Draw a reproducible random sample of twenty rows per cut date and status, for auditors."""
    return draw_audit_sample(*read_source_and_target(spark, data_dir), seed=seed)


def recon_break_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of consecutive months for which each account has failed reconciliation."""
    return compute_break_ageing(*read_source_and_target(spark, data_dir))


def recon_run_changes(
    spark: SparkSession, data_dir: str, earlier_run: date = date(2025, 1, 15)
) -> DataFrame:
    """Report keys fixed, broken or added by late-arriving data since an earlier validation date."""
    return diff_runs(*read_source_and_target(spark, data_dir), earlier_run)

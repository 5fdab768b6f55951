"""Summary reports for signing off a reconciliation and locating discrepancies."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tieout.functions.aggregates import sum_if, sums
from tieout.functions.logic import all_of, any_of, is_blank, all_not_null
from tieout.functions.values import AMOUNT_TYPE, zero_if_null, ratio
from tieout.operators.reconcile import (
    is_within_tolerance,
    is_break,
    label_counts,
    measures_within_tolerance,
)
from tieout.operators.sides import union_sides
from tieout.operators.tallies import label_for_tolerance, aggregate_pairs_by_tolerance
from tieout.plans.extracts.reading import cast_total_records
from tieout.plans.recon.accounts import (
    ACCOUNT_COMPARISON,
    JOIN_KEY,
    MEASURES,
    aggregate_account_pairs,
    read_source_and_target,
    side_counts,
    normalize_warehouse_accounts,
)
from tieout.sources.tables import Tables, create_small_df

SWEEP_TOLERANCES = tuple(map(Decimal, ("0.00", "0.01", "0.10", "1.00", "100.00")))

# Names of the two legacy systems and the warehouse in the three-way comparison.
LEGACY_SYSTEMS = ("teradata", "oracle")
WAREHOUSE = "azure"
SYSTEMS = (*LEGACY_SYSTEMS, WAREHOUSE)


def summarise_statuses(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Roll up label counts and break amounts by cut date and form (level 2), date (1), overall (0)."""
    group_cols = ("level", "fecha_corte", "formato")
    per_form_df = (
        aggregate_account_pairs(source_df, target_df)
        .groupBy("fecha_corte", "formato")
        .agg(
            F.sum("weight").alias("n_rows"),
            *label_counts("weight"),
            sum_if(is_break(), "net").alias("net_diferencia"),
            sum_if(is_break(), "gross").alias("abs_diferencia"),
        )
    )
    level = col("level")
    exploded_df = per_form_df.withColumn("level", explode(lit([0, 1, 2]))).withColumns(
        {
            "fecha_corte": when(level >= 1, col("fecha_corte")),
            "formato": when(level >= 2, col("formato")),
        }
    )
    # The sign-off report needs a grand total row even when the input is empty.
    grand_total_df = create_small_df(source_df.sparkSession, [(0,)], "level int")
    sum_exprs = (
        zero_if_null(F.sum(name)).alias(name)
        for name in per_form_df.columns
        if name not in group_cols
    )
    return (
        exploded_df.unionByName(grand_total_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*sum_exprs)
        .withColumn("share_correcto", ratio("n_correcto", "n_rows"))
    )


def sweep_tolerances(
    source_df: DataFrame,
    target_df: DataFrame,
    tolerances: Sequence[Decimal] = SWEEP_TOLERANCES,
) -> DataFrame:
    """Count labels per form for each tolerance, matching the rows only once."""
    label_structs = (
        struct(
            lit(tol).cast(AMOUNT_TYPE).alias("tolerancia"),
            label_for_tolerance(tol).alias("estado"),
        )
        for tol in tolerances
    )
    return (
        aggregate_pairs_by_tolerance(
            source_df, target_df, ACCOUNT_COMPARISON, tolerances
        )
        .select("formato", "weight", inline(array(*label_structs)))
        .groupBy("tolerancia", "formato")
        .agg(*label_counts("weight"))
    )


def compute_control_totals(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Compute both sides' counts and sums per cut date and entity, and whether their rows match.

    No join is needed: the sides are identical if every distinct row has the same count in both.
    """
    counts_match = col("n_source") == col("n_target")
    sum_exprs = [
        zero_if_null(F.sum(col(measure) * col(count_col))).alias(f"{measure}{suffix}")
        for measure in MEASURES
        for count_col, suffix in (("n_source", ""), ("n_target", "_az"))
    ]
    totals_df = (
        _count_rows_per_side(source_df, target_df, (*JOIN_KEY, *MEASURES))
        .groupBy("fecha_corte", "entidad")
        .agg(
            *sums("n_source", "n_target"),
            *sum_exprs,
            bool_and(counts_match).alias("identical"),
        )
    )
    totals_agree = (counts_match & measures_within_tolerance(ACCOUNT_COMPARISON)).alias(
        "totals_agree"
    )
    return totals_df.select(*totals_df.columns[:-1], totals_agree, "identical")


def find_duplicate_keys(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return incomplete or duplicate join keys, with the number of result rows each produces."""
    n_source = col("n_source")
    n_target = col("n_target")
    is_matched = all_not_null(JOIN_KEY) & (n_source > 0) & (n_target > 0)
    n_result = when(is_matched, n_source * n_target).otherwise(n_source + n_target)
    problem = (
        when(any_of(is_blank(col(name)) for name in JOIN_KEY), "incomplete")
        .when((n_source > 1) & (n_target > 1), "both_repeated")
        .when(n_source > 1, "source_repeated")
        .when(n_target > 1, "target_repeated")
    )
    counts_df = _count_rows_per_side(source_df, target_df, JOIN_KEY)
    classified_df = counts_df.withColumns({"n_result": n_result, "problem": problem})
    return classified_df.filter(col("problem").isNotNull())


def compare_origins(
    records_df: DataFrame, report_df: DataFrame, report: str
) -> DataFrame:
    """Compare totals across both legacy systems and the warehouse, identifying a single outlier."""
    warehouse_df = normalize_warehouse_accounts(
        report_df.filter(col("informe") == report)
    ).select(
        lit(WAREHOUSE).alias("origen"),
        "fecha_corte",
        "entidad",
        col("saldo").alias("total"),
    )
    sum_exprs = [
        F.sum(when(col("origen") == system, col("total"))).alias(f"total_{system}")
        for system in SYSTEMS
    ]
    others_agree = {
        system: is_within_tolerance(
            *(f"total_{other}" for other in SYSTEMS if other != system)
        )
        for system in SYSTEMS
    }
    only_one_pair_agrees = (
        sum(pair_agrees.cast("int") for pair_agrees in others_agree.values()) == 1
    )
    verdict = when(all_of(others_agree.values()), "all_agree")
    for system, pair_agrees in others_agree.items():
        verdict = verdict.when(only_one_pair_agrees & pair_agrees, system)
    return (
        cast_total_records(records_df.filter(col("origen").isin(*LEGACY_SYSTEMS)))
        .unionByName(warehouse_df)
        .filter(col("fecha_corte").isNotNull() & (col("entidad") != ""))
        .groupBy("fecha_corte", "entidad")
        .agg(*sum_exprs)
        .withColumn("verdict", verdict.otherwise("unclear"))
    )


def _count_rows_per_side(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        union_sides(source_df.select(*columns), target_df.select(*columns))
        .groupBy(*columns)
        .agg(*side_counts())
    )


def recon_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label counts and break amounts by cut date and form, with subtotals, for sign-off."""
    return summarise_statuses(*read_source_and_target(spark, data_dir))


def recon_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label counts at several tolerances, to help choose one per form."""
    return sweep_tolerances(*read_source_and_target(spark, data_dir))


def recon_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cut dates and entities need row-level comparison, as a first migration check."""
    return compute_control_totals(*read_source_and_target(spark, data_dir))


def recon_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, which cause join fan-out, and incomplete keys, which never match."""
    return find_duplicate_keys(*read_source_and_target(spark, data_dir))


def recon_origin_compare(
    spark: SparkSession, data_dir: str, report: str = "PROVISIONES"
) -> DataFrame:
    """Report which of the three systems disagrees on an entity's total for a cut date."""
    tables = Tables(spark, data_dir)
    return compare_origins(tables["extract_records"], tables["report_rows"], report)

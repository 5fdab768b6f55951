"""Enrich wide rows with line dates and ids, and repartition them for writing, in one shuffle."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, inline, inline_outer, struct, when

from tieout.functions.logic import all_not_null
from tieout.operators.joins import lookup_join
from tieout.operators.skew import split_by_hot_keys, detect_hot_keys
from tieout.operators.unpivot import value_columns
from tieout.plans.forms import (
    ENTITY_KEY,
    LINE_KEY,
    FORM_TRANSMISSION_KEY,
    SUBMISSION_KEY,
)
from tieout.plans.forms.typed_facts import (
    SUBMISSION_LINE_KEY,
    opening_date,
    with_line_dates,
)
from tieout.session import run_in_parallel
from tieout.sizing import cluster_by, estimate_sort_task_count

_PARTITION_COLUMNS = ("fecha_corte", "codigo_formato")
_SORT_COLUMNS = (*_PARTITION_COLUMNS, *ENTITY_KEY)
_ID_COLUMNS = ("sk_lote", "ent_id")


def repartition_for_write(df: DataFrame, form_transmissions: DataFrame) -> DataFrame:
    """Add line dates as in ``with_line_dates``, add the ids, and repartition for writing.

    Each row is repeated for every ``sk_lote`` and ``ent_id`` of its form transmission.

    Each task gets few forms and cut dates, and no more cells than its writer can sort in memory.
    Only skewed submissions too large for one task fall back to joins, which need several shuffles.
    """
    n_rows, *hot_key_results = run_in_parallel(
        df.count,
        lambda: detect_hot_keys([df], SUBMISSION_KEY),
        lambda: detect_hot_keys([df, df], SUBMISSION_LINE_KEY),
    )
    n_tasks = estimate_sort_task_count(df.sparkSession, n_rows * len(value_columns(df)))
    form_transmissions = form_transmissions.select(*FORM_TRANSMISSION_KEY, *_ID_COLUMNS)
    hot_key_dfs = [
        keys_df.drop(*LINE_KEY) for keys_df in hot_key_results if keys_df is not None
    ]
    if not hot_key_dfs:
        return _repartition_by_submission(df, form_transmissions, n_tasks)
    hot_keys_df = reduce(DataFrame.union, hot_key_dfs).dropDuplicates(
        list(SUBMISSION_KEY)
    )
    unskewed_df, skewed_df = split_by_hot_keys(df, SUBMISSION_KEY, hot_keys_df)
    joined_df = lookup_join(
        with_line_dates(skewed_df),
        form_transmissions,
        FORM_TRANSMISSION_KEY,
        "inner",
        nulls_match=True,
    )
    return _repartition_by_submission(
        unskewed_df, form_transmissions, n_tasks
    ).unionByName(cluster_by(joined_df, _PARTITION_COLUMNS))


def _repartition_by_submission(
    df: DataFrame, form_transmissions: DataFrame, n_tasks: int
) -> DataFrame:
    """Range-partition by submission, then add ids and line dates using window functions.

    The form transmissions are unioned with the rows so that both windows reuse one partitioning.
    """
    ids_df = form_transmissions.select(
        *FORM_TRANSMISSION_KEY, struct(*_ID_COLUMNS).alias("_ids")
    )
    combined_df = df.unionByName(ids_df, allowMissingColumns=True).repartitionByRange(
        n_tasks, *_SORT_COLUMNS
    )
    transmission_window = Window.partitionBy(*_SORT_COLUMNS, "cidt")
    line_window = Window.partitionBy(*_SORT_COLUMNS, *LINE_KEY)
    line_date = when(
        all_not_null(SUBMISSION_LINE_KEY), struct(opening_date().alias("line_date"))
    )
    return (
        combined_df.withColumn(
            "_all_ids", collect_list("_ids").over(transmission_window)
        )
        .filter(col("_ids").isNull())
        .withColumn("_dates", collect_list(line_date).over(line_window))
        .select(*df.columns, "_all_ids", inline_outer("_dates"))
        .select(*df.columns, "line_date", inline("_all_ids"))
    )

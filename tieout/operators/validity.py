"""Point-in-time joins and range checks for effective-dated dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, when

from tieout.functions.logic import all_of

START, END = "desde", "hasta"


def is_valid_on(date_column: str) -> Column:
    """Check that the date is within ``desde`` to ``hasta``, inclusive. Null bounds never match."""
    return col(date_column).between(col(START), col(END))


def join_point_in_time(
    df: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    date_column: str,
    value_column: str,
    how: str = "left",
) -> DataFrame:
    """Add ``value_column`` from each matching dimension row that is valid on ``date_column``.

    ``on`` maps join keys in ``df`` to those in the dimension. Overlapping ranges duplicate a row,
    and a gap yields null or, for ``inner``, drops it. The equality conditions make this a hash join
    with a range filter, and Spark broadcasts the dimension as long as its files are small.
    """
    lookup = dimension.select(*on.values(), START, END, value_column)
    keys_match = all_of(
        col(left_key) == col(right_key) for left_key, right_key in on.items()
    )
    return df.join(lookup, keys_match & is_valid_on(date_column), how).drop(
        *on.values(), START, END
    )


def find_range_issues(ranges: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return validity ranges with an ``issue``: ``open``, ``backwards``, ``overlap`` or ``gap``.

    ``reach`` is the latest end date among the preceding well-formed ranges for the same key.
    """
    start, end = col(START), col(END)
    bounds_issue = when(start.isNull() | end.isNull(), "open").when(
        start > end, "backwards"
    )
    preceding_window = Window.partitionBy(*key_columns).orderBy(START, END)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = when(
        bounds_issue.isNull(),
        F.max(when(bounds_issue.isNull(), end)).over(preceding_window),
    )
    days_since_previous_end = datediff(start, "reach")
    continuity_issue = when(days_since_previous_end <= 0, "overlap").when(
        days_since_previous_end > 1, "gap"
    )
    return (
        ranges.withColumn("reach", max_previous_end)
        .select(
            *key_columns,
            START,
            END,
            coalesce(bounds_issue, continuity_issue).alias("issue"),
            "reach"
        )
        .filter(col("issue").isNotNull())
    )

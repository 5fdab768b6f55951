"""Union two datasets so that both can be processed in a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tieout.functions.logic import all_not_null
from tieout.operators.joins import lookup_join
from tieout.operators.ranking import window_by_keys
from tieout.operators.skew import detect_and_split_hot_keys
from tieout.sources.scratch import materialize

LEFT, RIGHT = 0, 1


def union_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, tagging each row with its ``side``."""
    return left_df.withColumn("side", lit(LEFT)).unionByName(
        right_df.withColumn("side", lit(RIGHT))
    )


def is_from_side(side: int) -> Column:
    """Check whether a unioned row came from the given side, ``LEFT`` or ``RIGHT``."""
    return col("side") == side


def filter_unmatched(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the unioned rows whose key contains a null or is absent from the other side."""
    regular_df, hot_df = detect_and_split_hot_keys(df, keys, row_ids=["id"])
    window = window_by_keys(keys)
    flagged_df = regular_df.withColumn(
        "_alone", F.min("side").over(window) == F.max("side").over(window)
    )
    if hot_df is not None:
        key_flags_df = hot_df.groupBy(*keys).agg(
            (F.min("side") == F.max("side")).alias("_alone")
        )
        flagged_df = flagged_df.unionByName(
            lookup_join(hot_df, materialize(key_flags_df), keys)
        )
    return flagged_df.filter(col("_alone") | ~all_not_null(keys)).drop("_alone")

"""Add expensive columns without repeated evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    The optimizer inlines a column's expression into every filter and join condition that
    references it, so text would be parsed repeatedly. A generator acts as an optimization barrier,
    and this one yields exactly one row per input row.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))

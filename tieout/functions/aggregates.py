"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, when


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching the condition, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def sums(*column_names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in column_names]


def count_distinct_with_nulls(*column_names: str) -> Column:
    """Count distinct combinations of the columns, treating null as a value."""
    return count_distinct(struct(*column_names))

"""Predicates over column lists that are only known at run time."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check whether all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in column_names)


def is_blank(value: Column) -> Column:
    """Check whether a value is null or an empty string, regardless of the column's type."""
    return value.isNull() | (value.cast("string") == "")

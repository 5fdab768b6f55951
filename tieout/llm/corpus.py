"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    from_json,
    lit,
    struct,
    transform,
    xxhash64,
)


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_id() -> Column:
    """Return the document id as a long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a non-null composite key that distinguishes different texts with the same id."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested Python value as a single literal; ``lit`` would create one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda x: func(x))[0]

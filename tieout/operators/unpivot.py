"""Unpivot numbered value columns into one row per cell."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

_VALUE_COLUMN_PATTERN = re.compile(r"col([0-9]+)", re.IGNORECASE)


def value_columns(df: DataFrame) -> dict[str, int]:
    """Map every column named ``col<N>`` in the schema to its number."""
    matches = filter(None, map(_VALUE_COLUMN_PATTERN.fullmatch, df.columns))
    return {match[0]: int(match[1]) for match in matches}


def unpivot_values(df: DataFrame) -> DataFrame:
    """Unpivot the value columns into ``numero_columna`` and ``raw_text``, keeping nulls.

    All other columns are repeated on each output row.
    """
    column_numbers = value_columns(df)
    if not column_numbers:
        raise ValueError(
            f"none of the columns {df.columns} is a value column such as col1"
        )
    id_columns = [name for name in df.columns if name not in column_numbers]
    cells = (
        struct(
            lit(n).alias("numero_columna"), col(name).cast("string").alias("raw_text")
        )
        for name, n in column_numbers.items()
    )
    return df.select(*id_columns, inline(array(*cells)))

"""Test helpers for comparing results and querying a data directory with DuckDB."""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tieout.sources.locations import Location
from tieout.sql_forms import has_sql_file, build_sql_query


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL file against ``data_dir`` with DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(build_sql_query(name)).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as sorted tuples for order-independent comparison, keeping duplicates."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, tuple(map(_sort_key, value))
    return (0,) if value is None else (2,) if value != value else (1, value)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def describe_row_diff(actual, expected) -> str:
    """Describe how two results differ, ignoring row order; return an empty string if they match."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        if left != right and (
            len(left) != len(right) or not all(map(_values_equal, left, right))
        ):
            return f"{len(actual_rows)} rows for {len(expected_rows)}; first difference:\n{left}\n{right}"
    return (
        ""
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows for {len(expected_rows)}"
    )


def assert_same_rows(actual, expected) -> None:
    diff = describe_row_diff(actual, expected)
    assert not diff, diff


def fetch_sql_records(name_or_sql: str, data_dir: str) -> list[SimpleNamespace]:
    """Run a named SQL file or a SQL statement and return rows with columns as attributes."""
    query = build_sql_query(name_or_sql) if has_sql_file(name_or_sql) else name_or_sql
    rows = connect_duckdb(data_dir).sql(query).to_arrow_table().to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def list_parquet_files(folder: Location) -> set[Path]:
    """List Parquet files recursively. File names change whenever the data is rewritten."""
    return set(Path(folder.path).rglob("*.parquet"))


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing all ``except Exception`` handlers."""


@contextmanager
def stopping_at(owner: type, method: str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before or after the first call to ``method`` and assert it occurs."""
    original = getattr(owner, method)

    def crash(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, crash)
        yield


def mask_new_batch_ids(facts_df: DataFrame, data_dir: str) -> DataFrame:
    """Replace batch ids absent from the input data with -1 to match the reference SQL."""
    query = "SELECT sk_lote FROM batch_register UNION SELECT sk_lote FROM form_facts"
    existing_ids = [
        row.sk_lote
        for row in fetch_sql_records(query, data_dir)
        if row.sk_lote is not None
    ]
    batch_id = col("sk_lote")
    return facts_df.withColumn(
        "sk_lote", when(~batch_id.isin(existing_ids), -1).otherwise(batch_id)
    )

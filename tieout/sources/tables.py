"""Load input tables from a data directory, each stored as ``<name>.parquet`` or ``<name>``."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tieout.sources.locations import Location
from tieout.sources.schemas import TABLE_SCHEMAS, FORM_ROW_DESCRIPTORS

_PARQUET_SUFFIX = ".parquet"


class Tables(Mapping[str, DataFrame]):
    """A lazily loaded mapping of table names to the DataFrames in a data directory.

    Multiple directories are searched in order and the first match is used. A warehouse listed
    before the input directory therefore supplies the loaded facts and batch register.

    Jobs that need several tables accept any mapping of names to DataFrames, such as a plain dict
    or the result of ``read_catalog_tables``.
    """

    def __init__(self, spark: SparkSession, data_dir: str | Sequence[str]):
        paths = data_dir if isinstance(data_dir, (list, tuple)) else [data_dir]
        self._folders = [Location(spark, str(path)) for path in paths]
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            candidates = (
                folder / f"{name}{suffix}"
                for folder in self._folders
                for suffix in (_PARQUET_SUFFIX, "")
            )
            location = next(filter(Location.exists, candidates), None)
            if location is None:
                raise KeyError(
                    f"no table {name} in {[folder.path for folder in self._folders]}"
                )
            schema = (
                _merge_form_schema(location)
                if name == "form_rows"
                else TABLE_SCHEMAS.get(name)
            )
            df = location.spark.read.load(location.path, "parquet", schema)
            # Spark puts partition columns last, and some may not be in the declared schema.
            expected_cols = (
                StructType.fromDDL(schema).names
                if name in TABLE_SCHEMAS
                else df.columns
            )
            self._opened[name] = (
                df if df.columns == expected_cols else df.select(*expected_cols)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        names = {name for folder in self._folders for name in folder.entries()}
        tables = {
            name
            for name in names
            if name.endswith(_PARQUET_SUFFIX) or name in TABLE_SCHEMAS
        }
        return iter(sorted({name.removesuffix(_PARQUET_SUFFIX) for name in tables}))

    def __len__(self) -> int:
        return sum(1 for _ in self)


def read_catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Load a catalog database's tables and views, as an alternative to a data directory."""
    names = (
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    )
    tables = {name: spark.table(f"{database}.`{name}`") for name in names}
    return {name: df.toDF(*map(str.lower, df.columns)) for name, df in tables.items()}


def _merge_form_schema(location: Location) -> StructType:
    """Merge file schemas and lowercase the names, so forms of different widths can share a table.

    Descriptor columns use their declared types, which Spark would infer for partition columns.
    """
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(FORM_ROW_DESCRIPTORS)
    }
    merged_schema = location.spark.read.parquet(location.path, mergeSchema=True).schema
    types = {field.name.lower(): field.dataType for field in merged_schema}
    return StructType(
        [StructField(name, declared_types.get(name, types[name])) for name in types]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
    )

"""Tables made up for the tests. Every name, figure and corrupted value in here is invented."""

import math
import random
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.plans.facts import FACT_ID_COLUMNS
from tieout.plans.forms import LINE_KEY
from tieout.plans.recon.accounts import ACCOUNT_COMPARISON
from tieout.sources.locations import Location
from tieout.sources.schemas import TABLE_SCHEMAS, EXTRACT_RECORDS, build_form_row_schema
from tieout.sources.tables import create_small_df

JAN = date(2024, 1, 31)
FEB = date(2024, 2, 29)
MAR = date(2024, 3, 31)
ALL_TIME_RANGE = (date(2000, 1, 1), date(2099, 12, 31))
NOON = datetime(2024, 4, 10, 12)

EDGE_CASE_CELLS = [
    *(
        "",
        "  ",
        " 12 ",
        "+.5",
        "15E-1",
        "5.",
        "-0",
        "007",
        "0.0005",
        "1e7",
        "2147483648",
        "-2.9",
    ),
    *(
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "12\n",
        "\t12",
        "1 2",
        "١٢",
        "1.234,50",
        "N/A",
    ),
    *(
        "1022024",
        "31022024",
        "29022024.9",
        "-1022024",
        "1010000",
        "310120245",
        "x" * 5000,
    ),
]
EDGE_CASE_RECORDS = [
    *(None, "", " ", ",", ",,,,,", '""', "#,1", "2024-01-31"),
    '2024-01-31,453,"Sur, S.A.","uno\ndos \\"tres\\"",12.345,"7"',
    '2024-01-31 23:59:59, 0453 ,Sur,"",-12.345,1e2,extra,"more, still"',
    "2024-02-30,2147483648, Sur ,back\\slash,?,12,50",
    '31/01/2024,4.0,Sur,5" pipe,1e40,NaN',
    '"2024-01-31",453,Sur,"carriage\r\nreturn",+.5,',
]


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Copy a data directory, appending duplicate rows and rows with one corrupted value."""
    rng = random.Random(1)
    bad_values_by_table = {
        "form_rows": {
            **{name: [None] for name in ("cidt", *LINE_KEY)},
            **{f"col{n}": EDGE_CASE_CELLS for n in (1, 2, 4, 5, 10, 11)},
        },
        "form_facts": {
            **{name: [None, -5] for name in (*FACT_ID_COLUMNS[1:], "sk_lote")},
            "fcsc_columna_valor": [None, 2.675, 1e30, math.nan],
        },
        "batch_register": {
            "cidt": [None],
            "proceso": ["CARGA_FORMATO"],
            "n_proceso": [9],
            "sk_lote": [2**63 - 1],
        },
        "report_rows": {
            **{name: [None] for name in ("tie_fecha", "formato", "cantidad")},
            **{name: [None, ""] for name in ("entidad", "cuenta")},
            "saldo": [None, 0.0, 2.675],
        },
        "extract_records": {
            "csv_text": EDGE_CASE_RECORDS,
            "file_name": ["no header.csv"],
        },
    }
    for name in (*TABLE_SCHEMAS, "form_rows"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = table.to_pylist()
        template_rows = [row for row in rows if row.get("line_no") != 0]
        bad_values = bad_values_by_table.get(name, {})
        overrides = [
            {column: value} for column, values in bad_values.items() for value in values
        ]
        for override in 3 * [*overrides, *([{}] * 10 if bad_values else [])]:
            row = rng.choice(template_rows) | override
            rows.append(
                row
                | {
                    key: 10**9 + len(rows)
                    for key in ACCOUNT_COMPARISON.row_ids
                    if key in row
                }
            )
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_df(spark: SparkSession, ddl: str, *rows) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    columns = StructType.fromDDL(ddl).names
    tuples = [
        tuple(map(row.get, columns)) if isinstance(row, dict) else row for row in rows
    ]
    return create_small_df(spark, tuples, ddl)


def make_account_row(
    cuenta="a", saldo="1", cantidad="1", day=JAN, entidad="Sur", formato=453
) -> tuple:
    """Build an account row without a row ID."""
    measures = (
        None if value is None else Decimal(value) for value in (saldo, cantidad)
    )
    return day, formato, entidad, cuenta, *measures


def make_source_and_target(
    spark: SparkSession, source: list, target: list
) -> tuple[DataFrame, DataFrame]:
    """Create source and target DataFrames from ``make_account_row`` rows, with sequential IDs from 1."""
    ddl = (
        "fecha_corte date, formato int, entidad string, cuenta string,"
        " saldo decimal(29,2), cantidad decimal(29,2)"
    )
    return tuple(
        make_df(
            spark,
            f"{id_column} bigint, {ddl}",
            *((n, *row) for n, row in enumerate(rows, 1)),
        )
        for id_column, rows in zip(ACCOUNT_COMPARISON.row_ids, (source, target))
    )


def extract_records(
    spark: SparkSession, files: dict[tuple[str, int, str], list]
) -> DataFrame:
    """Create a DataFrame of extract records from file lines keyed by (origin, rule, file name)."""
    lines = [
        (origin, rule, "detalle", file_name, line_no, text, NOON)
        for (origin, rule, file_name), file_lines in files.items()
        for line_no, text in enumerate(file_lines)
    ]
    return make_df(
        spark, EXTRACT_RECORDS, *((n, *line) for n, line in enumerate(lines, 1))
    )


def make_form_row(
    entity=7, line=1, balance="100.5", day=JAN, form="453", cidt="t1", **overrides
) -> dict:
    """Build a form row that yields two facts with ``make_form_tables``: an opening date and a balance."""
    return {
        "cidt": cidt,
        "tipo_entidad": 1,
        "codigo_entidad": entity,
        "fecha_corte": day,
        "codigo_formato": form,
        "cod_unidad_captura": 1,
        "cod_subcuenta": 5,
        "consecutivo": line,
        "recibido_en": NOON,
        "col1": "1022023",
        "col4": balance,
    } | overrides


def form_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, build_form_row_schema(7).toDDL(), *rows)


def make_form_tables(spark: SparkSession, *rows: dict) -> dict[str, DataFrame]:
    """Bundle the rows with layouts for forms 453 and 454, entities 7 and 8, and empty fact and batch tables."""
    versions = {1: "453", 2: "454"}
    column_types = {1: "FECHA", 2: "NUMERO", 3: "DESCRIPCION", 4: "VALOR"}
    version_columns = list(product(versions, column_types))
    rows_by_table = {
        "form_versions": [(v, code, *ALL_TIME_RANGE) for v, code in versions.items()],
        "form_columns": [
            (10 * v + n, v, n, *ALL_TIME_RANGE) for v, n in version_columns
        ],
        "capture_units": [(100 * v, v, 1, *ALL_TIME_RANGE) for v in versions],
        "form_lines": [(1000 * v, v, 100 * v, 5, *ALL_TIME_RANGE) for v in versions],
        "unit_column_types": [
            (100 * v, 10 * v + n, n, column_types[n], *ALL_TIME_RANGE)
            for v, n in version_columns
        ],
        "entities": [(70, 1, 7, "Sur", None), (80, 1, 8, "Norte", None)],
        "form_facts": [],
        "batch_register": [],
    }
    tables = {
        name: make_df(spark, TABLE_SCHEMAS[name], *table_rows)
        for name, table_rows in rows_by_table.items()
    }
    return tables | {"form_rows": form_rows(spark, *rows)}


def write_data_dir(tables: Mapping[str, DataFrame], output_dir: Location) -> str:
    """Write each table as Parquet under ``output_dir`` and return the directory path."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet((output_dir / f"{name}.parquet").path)
    return output_dir.path

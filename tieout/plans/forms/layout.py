"""Resolve reported codes to entity ids and to the form layout ids valid on the cut date."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tieout.operators.joins import lookup_join
from tieout.operators.validity import END, START, join_point_in_time, find_range_issues
from tieout.plans.forms import ENTITY_KEY
from tieout.plans.forms.cells import CELL_KEY, get_numeric_cells
from tieout.sizing import spread
from tieout.sources.tables import Tables


class Dimension(NamedTuple):
    """Lookup specification for a layout dimension table.

    ``prefix`` is the prefix of its validity columns, and ``gives`` is the column a lookup returns.
    ``member`` maps the cell's join columns to the dimension's natural key columns.
    """

    prefix: str
    gives: str
    member: Mapping[str, str]


LAYOUT_DIMENSIONS = {
    "form_versions": Dimension("for", "for_id", {"codigo_formato": "for_codigo"}),
    "form_columns": Dimension(
        "col", "col_id", {"for_id": "col_for_id", "numero_columna": "col_codigo"}
    ),
    "capture_units": Dimension(
        "uca", "uca_id", {"for_id": "uca_for_id", "cod_unidad_captura": "uca_codigo"}
    ),
    "form_lines": Dimension(
        "rgl",
        "rgl_id",
        {"for_id": "rgl_for_id", "uca_id": "rgl_uca_id", "cod_subcuenta": "rgl_codigo"},
    ),
    "unit_column_types": Dimension(
        "relucacol",
        "tipdat_nombre",
        {"uca_id": "relucacol_uca_id", "col_id": "relucacol_col_id"},
    ),
}


def layout_table(tables: Mapping[str, DataFrame], table_name: str) -> DataFrame:
    """Return a layout table with its validity columns renamed to ``desde`` and ``hasta``."""
    prefix = LAYOUT_DIMENSIONS[table_name].prefix
    return tables[table_name].withColumnsRenamed(
        {f"{prefix}_fecha_{bound}": bound for bound in (START, END)}
    )


def with_entity_id(df: DataFrame, entities: DataFrame, how: str = "left") -> DataFrame:
    """Add ``ent_id`` by joining on type and code. Duplicate keys in ``entities`` duplicate rows."""
    key_mapping = dict(zip(("ent_tipo", "ent_entidad"), ENTITY_KEY))
    return lookup_join(
        df,
        entities.select("ent_id", *key_mapping).withColumnsRenamed(key_mapping),
        ENTITY_KEY,
        how,
    )


def with_layout_ids(
    df: DataFrame, tables: Mapping[str, DataFrame], *table_names: str, how: str = "left"
) -> DataFrame:
    """Join the given layout tables in order, as of each row's cut date."""
    for table_name in table_names:
        _, output_column, key_mapping = LAYOUT_DIMENSIONS[table_name]
        df = join_point_in_time(
            df,
            layout_table(tables, table_name),
            key_mapping,
            "fecha_corte",
            output_column,
            how,
        )
    return df


def resolved_cells(
    df: DataFrame, tables: Mapping[str, DataFrame], keep_unversioned: bool = False
) -> DataFrame:
    """Return the numeric cells with the layout ids and data type valid on their cut date.

    Cells without a form version are dropped unless ``keep_unversioned`` is set; any other failed
    lookup yields null. Version, unit and line are constant within a row, so they are joined before
    the row is unpivoted into a dozen cells.
    """
    how = "left" if keep_unversioned else "inner"
    versioned_df = with_layout_ids(df, tables, "form_versions", how=how)
    lines_df = with_layout_ids(versioned_df, tables, "capture_units", "form_lines")
    return with_layout_ids(
        get_numeric_cells(lines_df), tables, "form_columns", "unit_column_types"
    )


def find_validity_issues(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find layout rows whose validity range is open-ended, inverted, overlapping or after a gap."""

    def select_ranges(table_name: str) -> DataFrame:
        member_label = concat_ws(
            "/", *LAYOUT_DIMENSIONS[table_name].member.values()
        ).alias("member")
        return layout_table(tables, table_name).select(
            lit(table_name).alias("dimension"), member_label, START, END
        )

    return find_range_issues(
        reduce(DataFrame.union, map(select_ranges, LAYOUT_DIMENSIONS)),
        ["dimension", "member"],
    )


def form_cell_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric cell with its form version, entity, column, unit, line and data type."""
    tables = Tables(spark, data_dir)
    cells_df = resolved_cells(
        with_entity_id(spread(tables["form_rows"]), tables["entities"]), tables
    )
    id_columns = ("for_id", "ent_id", "col_id", "uca_id", "rgl_id")
    return cells_df.select(*CELL_KEY, "valor", *id_columns, "tipdat_nombre")


def dimension_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validity ranges that would duplicate or drop facts."""
    return find_validity_issues(Tables(spark, data_dir))

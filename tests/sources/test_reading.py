"""Tests for reading input tables and extract files, and for scratch storage."""

from pathlib import Path

import pytest

from tests.by_hand import split_csv_fields
from tests.made_up import EDGE_CASE_RECORDS, extract_records, make_df
from tests.support import assert_same_rows
from tieout.plans.extracts.reading import land
from tieout.plans.forms.cells import get_numeric_cells
from tieout.plans.recon.rules import ReconciliationTask, build_reconciliation_tasks
from tieout.session import run_in_parallel
from tieout.sources.extract_files import ExtractFiles
from tieout.sources.extract_records import filter_data_records, field_at, split_records
from tieout.sources.locations import Location
from tieout.sources.scratch import materialize, scratch_scope
from tieout.sources.tables import Tables

HEADER = "d,f,e,c,s,n"


def test_file_parsing_matches_reference_parser(spark):
    files = {
        ("teradata", 1, "wide.csv"): [HEADER, *EDGE_CASE_RECORDS, HEADER],
        ("teradata", 1, "_odd/na~me%ñ" * 40): ['"a,b",c', *EDGE_CASE_RECORDS],
        ("or/acle", 2, "one.csv"): ["only", "x" * 50_000],
    }
    column_counts = dict(zip(files, (6, 2, 1)))
    expected = [
        (*file_key, split_csv_fields(record, column_counts[file_key]))
        for file_key, (_, *records) in files.items()
        for record in filter(None, records)
    ]
    files["teradata", 1, "headless.csv"] = [None, "1,2"]
    assert_same_rows(
        land(extract_records(spark, files), keep_names=True).read_all(), expected
    )


def test_split_records_matches_reference_parser(spark):
    records_df = filter_data_records(
        extract_records(spark, {("o", 1, "f"): [HEADER, *EDGE_CASE_RECORDS]})
    )
    fields_df = split_records(records_df, 6).select(*map(field_at, range(1, 7)))
    assert_same_rows(
        fields_df, [split_csv_fields(text, 6) for text in EDGE_CASE_RECORDS if text]
    )


def test_malformed_quoting_does_not_consume_next_record(spark):
    # The malformed records are synthetic test data.
    files = {("o", 1, "f"): ["a,b", '1,"never closed', "2,sound", "3,bare\nline feed"]}
    fields_df = land(extract_records(spark, files)).read("o", 1, 2)
    assert_same_rows(fields_df.select(field_at(1)), [("1",), ("2",), ("3",)])


def test_large_file_is_landed_as_multiple_part_files(spark, hot_paths):
    landed_files = land(
        extract_records(spark, {("o", 1, "f"): ["a", *map(str, range(40))]})
    )
    fields_df = landed_files.read("o", 1, 1)
    assert len(fields_df.inputFiles()) > 4
    assert_same_rows(fields_df, [(str(n),) for n in range(40)])


def test_external_files_are_read_in_place(folder):
    partition_dir = Path(folder.path) / "origen=oracle" / "id_parametro=3"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_bytes(
        b'day,"name, full"\r\n2024-01-31,"Sur, S.A."\r\n'
    )
    files = ExtractFiles.found_in(folder)
    assert build_reconciliation_tasks([], files.inventory) == [
        ReconciliationTask(3, "oracle", 1, 1, 2, 2)
    ]
    assert_same_rows(files.read("oracle", 3, 2), [("2024-01-31", "Sur, S.A.")])


def test_inventory_counts_records_not_lines_per_file(folder, settings):
    settings({"spark.sql.files.maxPartitionBytes": 100})
    partition_dir = Path(folder.path) / "origen=oracle" / "id_parametro=3"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_text(
        'day,"full\nname",sum\n' + '2024-01-31,"Sur\nS.A.",1\n' * 500
    )
    (partition_dir / "b.csv").write_text("day\n")
    files = ExtractFiles.found_in(folder)
    inventory_df = files.inventory.select("file_name", "n_records", "max_width")
    assert_same_rows(inventory_df, [("a.csv", 500, 3), ("b.csv", 0, 1)])


def test_merges_schemas_across_form_partitions(spark, folder):
    forms_dir = folder / "form_rows.parquet"
    make_df(spark, "COL1 string", ("1",)).write.parquet(
        (forms_dir / "Codigo_Formato=0453").path
    )
    wider_df = make_df(spark, "COL1 string, COL14 string", ("2", "3"))
    wider_df.write.parquet((forms_dir / "Codigo_Formato=454").path)
    cells_df = get_numeric_cells(Tables(spark, folder.path)["form_rows"])
    assert cells_df.columns == ["codigo_formato", "numero_columna", "valor"]
    assert_same_rows(cells_df, [("0453", 1, 1.0), ("454", 1, 2.0), ("454", 14, 3.0)])


def test_missing_table_error_includes_table_name(spark, folder):
    with pytest.raises(KeyError, match="entities"):
        Tables(spark, folder.path)["entities"]


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = Location(spark, spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    entries_before = checkpoint_dir.entries().keys()
    with scratch_scope():
        run_in_parallel(
            lambda: materialize(spark.range(3)), lambda: materialize(outer_df)
        )
        assert len(checkpoint_dir.entries()) == len(entries_before) + 2
    assert checkpoint_dir.entries().keys() == entries_before
    assert outer_df.count() == 3

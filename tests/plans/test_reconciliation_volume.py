"""Tests for the size of the intermediate data written during reconciliation."""

from tests.made_up import extract_records
from tests.support import assert_same_rows
from tieout.sources.extract_files import LandedFiles


def test_merged_extracts_are_compressed_and_round_trip(spark, folder, tmp_path):
    rows = [("2024-01-31", f"Crédito, línea\n{n}") for n in range(2000)]
    records = ["fecha,cuenta", *(f'{day},"{name}"' for day, name in rows)]
    records_df = extract_records(spark, {("oracle", 1, "a.csv"): records})
    files = LandedFiles.land(records_df, folder / "files", keep_names=False)
    assert_same_rows(files.read("oracle", 1, 2), rows)
    n_bytes = sum(part_file.stat().st_size for part_file in tmp_path.rglob("part-*"))
    assert 0 < n_bytes < sum(map(len, records)) / 3

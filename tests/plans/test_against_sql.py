"""Test that each query with reference SQL matches its result and has no cross joins in its plan."""

import re

import pytest

from tests.support import assert_same_rows, run_reference_sql, get_physical_plan
from tieout.catalogue import discover_queries
from tieout.plans.extracts.quarantine import validate_and_store_records
from tieout.sizing import ROWS_PER_TASK, SMALL_INPUT_BYTES
from tieout.sources.tables import Tables
from tieout.sql_forms import has_sql_file

QUERIES = {
    name: query for name, query in discover_queries().items() if has_sql_file(name)
}
SKEW_AWARE_QUERIES = [
    "form_typed_facts",
    "form_value_outliers",
    "recon_break_ageing",
    "recon_measure_differences",
    "recon_one_to_one",
    "recon_run_changes",
    "recon_tolerance_sweep",
    "recon_top_breaks",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, awkward_data, name):
    result_df = QUERIES[name](spark, awkward_data)
    expected = run_reference_sql(name, awkward_data)
    assert result_df.columns == expected.column_names
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_query_matches_reference_sql_when_all_duplicate_keys_are_hot(
    spark, settings, awkward_data, name
):
    settings({ROWS_PER_TASK: 1, SMALL_INPUT_BYTES: 0})
    assert_same_rows(
        QUERIES[name](spark, awkward_data), run_reference_sql(name, awkward_data)
    )


def test_every_validated_record_is_either_accepted_or_quarantined(
    spark, awkward_data, folder
):
    records_df = Tables(spark, awkward_data)["extract_records"]
    accepted_df, quarantined_df = (
        table.read() for table in validate_and_store_records(records_df, folder / "out")
    )
    assert_same_rows(
        accepted_df.union(quarantined_df).drop("reasons"),
        records_df.filter("line_no > 0"),
    )

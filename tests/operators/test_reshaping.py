"""Test unpivoting and point-in-time joins."""

import pytest

from tests.made_up import FEB, JAN, MAR, make_df
from tests.support import assert_same_rows
from tieout.operators.unpivot import unpivot_values
from tieout.operators.validity import join_point_in_time


def test_unpivot_infers_value_columns_from_schema(spark):
    ddl = "protocolo string, COL1 string, col27 int, col2x string"
    unpivoted_df = unpivot_values(make_df(spark, ddl, ("p", None, 5, "x")))
    assert_same_rows(unpivoted_df, [("p", "x", 1, None), ("p", "x", 27, "5")])


def test_unpivot_raises_without_value_columns(spark):
    with pytest.raises(ValueError, match="value column"):
        unpivot_values(make_df(spark, "colour string"))


def test_point_in_time_join_includes_bounds_fans_out_on_overlaps_and_ignores_open_ranges(
    spark,
):
    ranges = [(1, "first", JAN, FEB), (1, "second", FEB, FEB), (1, "open", JAN, None)]
    dimension_df = make_df(
        spark, "member int, name string, desde date, hasta date", *ranges
    )
    df = make_df(spark, "code int, day date", (1, JAN), (1, FEB), (1, MAR), (None, JAN))
    joined_df = join_point_in_time(df, dimension_df, {"code": "member"}, "day", "name")
    expected_matches = [(1, JAN, "first"), (1, FEB, "first"), (1, FEB, "second")]
    assert_same_rows(joined_df, [*expected_matches, (1, MAR, None), (None, JAN, None)])

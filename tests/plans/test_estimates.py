"""Check that approximate aggregates and samples stay within their stated error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, describe_row_diff, fetch_sql_records
from tieout.plans.forms.plausibility import form_column_profile
from tieout.plans.recon.accounts import read_source_and_target
from tieout.plans.recon.breaks import draw_audit_sample, recon_audit_sample


@pytest.fixture(scope="module")
def status(small_data):
    return fetch_sql_records("recon_status", small_data)


def is_near_quantile(estimate, sorted_values, quantile, relative_error):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_column_profile(spark, awkward_data):
    cells_by_column = defaultdict(list)
    for cell in fetch_sql_records("all_cells", awkward_data):
        cells_by_column[cell.codigo_formato, cell.numero_columna].append(cell)
    for row in form_column_profile(spark, awkward_data).collect():
        cells = cells_by_column.pop(row[:2])
        values = sorted(cell.valor for cell in cells if cell.valor is not None)
        null_count = sum(cell.raw_text is None for cell in cells)
        assert row[2:5] == (
            null_count,
            len(cells) - null_count - len(values),
            len(values),
        )
        assert row[5:8] == (
            min(values, default=None),
            max(values, default=None),
            approx_distinct_count(values),
        )
        assert (
            is_near_quantile(row.median, values, 0.5, 0.01)
            if values
            else row.median is None
        )
    assert not cells_by_column


def test_audit_sample_is_unbiased_and_deterministic(spark, small_data, status):
    sample = {row[:2]: row for row in recon_audit_sample(spark, small_data).collect()}
    strata, in_lower_half = defaultdict(list), []
    for row in sorted(
        status, key=lambda row: (row.record_id or math.inf, row.row_id or math.inf)
    ):
        strata[row.fecha_corte, row.estado].append((row.record_id, row.row_id))
    for members in strata.values():
        sampled_indices = [n for n, ids in enumerate(members) if ids in sample]
        assert len(sampled_indices) == min(20, len(members))
        assert {sample[members[n]].stratum_rows for n in sampled_indices} == {
            len(members)
        }
        in_lower_half += [
            2 * n < len(members) for n in sampled_indices if len(members) >= 100
        ]
    assert 0.35 <= statistics.mean(in_lower_half) <= 0.65

    repartitioned = [
        df.repartition(7) for df in read_source_and_target(spark, small_data)
    ]
    assert_same_rows(draw_audit_sample(*repartitioned), sample.values())
    assert describe_row_diff(draw_audit_sample(*repartitioned, seed=2), sample.values())

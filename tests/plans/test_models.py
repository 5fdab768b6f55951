"""Test model accuracy on held-out periods and check for data leakage from those periods."""

import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.made_up import (
    JAN,
    make_account_row,
    make_form_row,
    form_rows,
    make_form_tables,
    make_df,
    make_source_and_target,
)
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    connect_duckdb,
    collect_sorted_rows,
)
from tieout.plans.forms import ENTITY_KEY, SERIES_KEY
from tieout.plans.forms.typed_facts import DATA_TYPES
from tieout.plans.models.break_risk import score_break_risk, recon_break_risk
from tieout.plans.models.cell_types import (
    EXAMPLE_KEY,
    form_cell_type_model,
    predict_types,
)
from tieout.plans.models.overdue_forecast import (
    forecast_overdue,
    vintage_overdue_forecast,
)
from tieout.plans.models.peer_groups import (
    entity_peer_deviations,
    entity_peer_groups,
    loan_books,
    compute_peer_deviations,
    assign_peer_groups,
)
from tieout.plans.recon.accounts import read_source_and_target
from tieout.sources.tables import Tables
from tieout.sql_forms import build_sql_query

CUTOFF = date(2024, 10, 1)


def test_break_risk(spark, small_data):
    scored_df = recon_break_risk(spark, small_data)
    labels_sql = f"""
        SELECT row_id, max(estado <> 'correcto')::INT FROM ({build_sql_query("recon_status")})
        WHERE row_id NOTNULL AND fecha_corte >= '{CUTOFF}' GROUP BY ALL
    """
    assert_same_rows(
        scored_df.drop("score"), connect_duckdb(small_data).sql(labels_sql).fetchall()
    )
    _, labels, scores = np.array(scored_df.collect()).T
    assert 0 <= scores.min() and scores.max() <= 1
    concordance = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    assert (concordance.mean() + 1) / 2 >= 0.70

    source, target = read_source_and_target(spark, small_data)
    scored_without_holdout = score_break_risk(
        source.filter(col("fecha_corte") < CUTOFF), target, CUTOFF
    )
    assert_same_rows(scored_without_holdout.drop("label"), scored_df.drop("label"))


def test_cell_types(spark, small_data):
    predictions = form_cell_type_model(spark, small_data)
    known_types_sql = f"""
        SELECT * EXCLUDE (names), if(len(names) = 1, names[1], NULL) FROM (
          SELECT {", ".join(EXAMPLE_KEY)},
            list(DISTINCT tipdat_nombre) FILTER (tipdat_nombre IN {DATA_TYPES}) AS names
          FROM ({build_sql_query("resolved_cells")}) WHERE fecha_corte >= '{CUTOFF}' GROUP BY ALL
        )
    """
    expected = connect_duckdb(small_data).sql(known_types_sql).fetchall()
    assert_same_rows(predictions.drop("predicted_type"), expected)
    rows = predictions.collect()
    assert {row.predicted_type for row in rows} == set(DATA_TYPES)
    assert (
        statistics.mean(r.predicted_type == r.known_type for r in rows if r.known_type)
        >= 0.9
    )


def test_overdue_forecast(spark, small_data):
    forecasts = vintage_overdue_forecast(spark, small_data)
    assert_same_rows(
        forecasts.drop("forecast"), run_reference_sql("overdue_outcomes", small_data)
    )
    current, actual, forecast = np.array(
        forecasts.drop(*SERIES_KEY).collect(), dtype=float
    ).T
    assert 0 <= forecast.min() and forecast.max() <= 1
    model_mae, naive_mae, mean_baseline_mae = (
        np.nanmean(abs(actual - f)) for f in (forecast, current, current.mean())
    )
    assert model_mae <= mean_baseline_mae / 3 and model_mae < naive_mae

    history_df = Tables(spark, small_data)["form_rows"].filter(
        col("fecha_corte") < CUTOFF
    )
    forecasts_without_holdout = forecast_overdue(history_df, date(2024, 9, 30))
    assert_same_rows(forecasts_without_holdout.drop("actual"), forecasts.drop("actual"))


def test_peer_groups(spark, small_data):
    clustered_df = entity_peer_groups(spark, small_data)
    assert_same_rows(
        clustered_df.drop("peer_group"), run_reference_sql("loan_books", small_data)
    )
    values = np.array(clustered_df.drop(*ENTITY_KEY).collect())
    features = values[:, :2]
    cluster_ids = values[:, 2].astype(int)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array([scaled[cluster_ids == n].mean(axis=0) for n in range(4)])
    assert ((scaled - centroids[cluster_ids]) ** 2).sum() <= 0.35 * (scaled**2).sum()
    nearest_centroid = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == cluster_ids).mean() >= 0.98


def test_peer_statistics_exclude_the_scored_entity(spark):
    overdue = {1: "10", 2: "20", 3: "30", 4: "90", 5: "50"}
    rows = (
        make_form_row(n, balance="100", col2="1", col3="200", col5=overdue[n])
        for n in overdue
    )
    ddl = "tipo_entidad int, codigo_entidad bigint, peer_group int"
    groups = make_df(spark, ddl, *((1, n, n // 5) for n in overdue))
    *_, outlier, singleton = collect_sorted_rows(
        compute_peer_deviations(form_rows(spark, *rows), groups)
    )
    assert outlier[-3:] == pytest.approx((3, 0.2, 7.0))
    assert singleton[-3:] == (0, None, None)


def test_peer_deviations_end_to_end(spark, small_data):
    rows = entity_peer_deviations(spark, small_data).collect()
    scored_rows = [row for row in rows if row.score is not None]
    assert len(scored_rows) > len(rows) / 2 and len({row[:3] for row in rows}) == len(
        rows
    )
    for row in scored_rows[::25]:
        peer_ratios = [
            other.overdue_ratio
            for other in rows
            if other[2:4] == row[2:4] and other != row
        ]
        z_score = (row.overdue_ratio - statistics.mean(peer_ratios)) / statistics.stdev(
            peer_ratios
        )
        assert (row.n_peers, row.score) == pytest.approx(
            (len(peer_ratios), z_score), rel=1e-4
        )


def test_models_handle_missing_training_history(spark):
    tables = make_form_tables(spark, make_form_row(col2="1", col3="200", col5="0"))
    rows = tables["form_rows"]
    assert score_break_risk(
        *make_source_and_target(spark, [], [make_account_row()]), JAN
    ).collect() == [(1, 1, 0.5)]
    assert {
        row.predicted_type for row in predict_types(rows, tables, JAN).collect()
    } == {"VALOR"}
    assert forecast_overdue(rows, JAN).first().forecast == 0
    assert assign_peer_groups(loan_books(rows)).first().peer_group == 0

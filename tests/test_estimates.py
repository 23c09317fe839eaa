"""Tests that sketches, sampling and clustering stay within their error bounds."""

import numpy as np
import pytest

from stationload.plans import backtest, calls, exploration, modelling
from stationload.plans.common_sql import with_view_definitions
from tests.builders import sheet_row, write_tables
from tests.compare import collect_sorted, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_sql_to_pandas(sql: str, folder: str):
    return run_sql(with_view_definitions(sql), folder).to_pandas()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    fact = run_sql_to_pandas(
        "SELECT network_id::TEXT scope, passengers FROM v_demand", folder
    ).dropna()
    quantiles = exploration.approx_demand_quantiles(spark, folder).collect()
    assert len(quantiles) == 6 * (fact.scope.nunique() + 1)
    for scope, per_mille, n, value in quantiles:
        values = (fact if scope == "all" else fact[fact.scope == scope]).passengers
        rank = per_mille / 1000 * n
        tolerance = 0.0005 * n + 1
        assert n == len(values) and (values == value).any()
        assert (values < value).sum() <= rank + tolerance and (
            values <= value
        ).sum() >= rank - tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT CASE WHEN day NOTNULL THEN 'day' WHEN week NOTNULL THEN 'week' ELSE 'all' END
                   AS grain,
               coalesce(day, week, min(requested_at::DATE)) AS start, count(DISTINCT text) AS n
        FROM (SELECT *, requested_at::DATE AS day, date_trunc('week', requested_at)::DATE AS week,
                     lower(station_text) AS text FROM api_requests WHERE text IS NOT NULL)
        GROUP BY GROUPING SETS ((day), (week), ()) ORDER BY ALL"""
    expected = [
        (g, s, pytest.approx(n, rel=0.05))
        for g, s, n in run_sql_to_pandas(exact_sql, folder).values
    ]
    assert collect_sorted(calls.approx_distinct_inputs(spark, folder)) == expected


def test_holdout_is_exactly_fifteen_percent_and_evenly_distributed(spark, folder):
    split = modelling.holdout_split(spark, folder).toPandas()
    observed_sql = (
        "SELECT row_id, slot FROM v_demand WHERE survey_year = 2023 AND passengers >= 0"
    )
    slots = run_sql_to_pandas(observed_sql, folder)
    assert sorted(zip(split.row_id, split.slot)) == sorted(
        zip(slots.row_id, slots.slot)
    )
    assert set(split.n_holdout) == {split.is_holdout.sum()} == {15 * len(slots) // 100}
    for key in ("hour", "day_type"):
        holdout_counts = split.groupby(key).is_holdout.sum()
        group_sizes = split.groupby(key).size()
        assert (
            (holdout_counts - 0.15 * group_sizes).abs() <= 2 * group_sizes**0.5 + 1
        ).all()


def test_residuals_are_sampled_uniformly(spark, folder):
    sample = backtest.baseline_residual_sample(spark, folder).toPandas()
    residuals_sql = "SELECT row_id, slot, actual, predicted AS exact, hour, day_type FROM v_residual"
    residuals = run_sql_to_pandas(residuals_sql, folder)
    matched = residuals.merge(sample.drop_duplicates(["row_id", "slot"]))
    assert (
        set(sample.sample_size)
        == {len(sample)}
        == {len(matched)}
        == {min(20_000, len(residuals))}
    )
    np.testing.assert_allclose(matched.predicted, matched.exact)
    np.testing.assert_allclose(sample.axis_limit, sample.actual.quantile(0.99))
    for key in ("hour", "day_type"):
        proportions = [
            pdf[key].value_counts(normalize=True) for pdf in (matched, residuals)
        ]
        assert (proportions[0] - proportions[1]).abs().max() < 0.02


def test_stations_are_assigned_to_nearest_centroid(spark, folder):
    profiles_sql = """
        SELECT nlc, slot_sum, [coalesce(x, 0) / slot_sum FOR x IN cells] AS shares, slot
        FROM v_row JOIN v_slot ON slot_index = list_position(cells, list_max(cells)) - 1
        WHERE survey_year = 2024 AND day_type = 'TWT' AND total > 0 AND slot_sum > 0 AND nlc NOTNULL
        QUALIFY row_id = min(row_id) OVER (PARTITION BY nlc)"""
    result = modelling.station_profile_clusters(spark, folder).toPandas()
    result = result.merge(run_sql_to_pandas(profiles_sql, folder), how="outer")
    assert (result.daily_entries == result.slot_sum).all() and (
        result.peak_slot == result.slot
    ).all()
    assert set(result.cluster_id) <= set(range(6))
    profiles, (ids, labels) = np.stack(result.shares), np.unique(
        result.cluster_id, return_inverse=True
    )
    centroids = np.stack(
        [profiles[result.cluster_id == cluster].mean(axis=0) for cluster in ids]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(labels)), labels], atol=1e-12
    )
    assert (result.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("n_stations", [0, 1, 3])
def test_clustering_handles_too_few_distinct_profiles(spark, tmp_path, n_stations):
    rows = [sheet_row(i, i, 2.0**i) for i in range(n_stations)]
    clusters_df = modelling.station_profile_clusters(
        spark, write_tables(tmp_path, station_entries=rows)
    )
    assert collect_sorted(clusters_df, "distance") == [(pytest.approx(0),)] * n_stations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridmarket.functions import clock
from gridmarket.models import congestion, forecast, regressions, shapes
from gridmarket.operators.neighbours import LEAF_SIZE, n_trees, nearest_neighbours
from gridmarket.operators.prices import in_bounds_interval_prices
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import FrameWarehouse, open_source
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    NAN,
    ancillary,
    award,
    hourly_prices,
    to_utc,
    price,
    area_reading,
    collect_sorted,
)

FORECAST_JOBS = {
    forecast.PriceModel: forecast.day_ahead_price_forecast,
    forecast.NegativePriceModel: forecast.negative_price_classifier,
}
PRICES_SQL = """
    SELECT node, intervalstarttime AS ts_utc, avg(lmp) AS lmp,
           timezone('America/Los_Angeles', intervalstarttime)::DATE AS local_date,
           hour(timezone('America/Los_Angeles', intervalstarttime)) AS clock_hour
    FROM energy_prices
    WHERE market_run_id = 'DAM' AND NOT isnan(lmp) AND lmp BETWEEN -150 AND 2000
    GROUP BY ALL
"""


def neighbour_distances(spark, points, leaf_size):
    """Validate all neighbour rows and return (actual, exact) distances for up to 500 points."""
    ids = [f"{n:05}" for n in range(len(points))]
    df = spark.createDataFrame(pa.table({"id": ids, "v": list(points)}))
    result = nearest_neighbours(df, "id", "v", 5, leaf_size).toArrow().to_pandas()
    result = result.sort_values(["id", "neighbour_rank"]).astype(
        {"id": int, "neighbour": int}
    )
    assert len(result) == len(points) * min(5, len(points) - 1)
    assert (result.id != result.neighbour).all() and not result.duplicated(
        ["id", "neighbour"]
    ).any()
    distances = np.linalg.norm(points[result.id] - points[result.neighbour], axis=1)
    assert np.allclose(result.distance, distances)
    sample_slice = slice(None, None, -(-len(points) // 500))
    exact = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:6]
        for point in points[sample_slice]
    ]
    return distances.reshape(len(points), -1)[sample_slice], np.array(exact)


@pytest.mark.parametrize("n, leaf_size", [(1, 8), (4, 8), (400, 1_024)])
def test_neighbours_within_one_leaf_are_exact(spark, n, leaf_size):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n, 6)) + 8 * rng.integers(3, size=(n, 1))
    points[: n // 3] = points[0]
    assert np.allclose(*neighbour_distances(spark, points, leaf_size))


@pytest.mark.parametrize("n_equal", [0, 17_000])
def test_approximate_neighbours_are_accurate_on_noise_at_subquadratic_cost(
    spark, n_equal
):
    points = np.random.default_rng(0).normal(size=(50_000, 24))
    points[:n_equal] = points[0]
    actual, exact = neighbour_distances(spark, points, LEAF_SIZE)
    assert np.mean(actual <= 1.1 * exact) >= 0.95
    assert n_trees(50_000) * LEAF_SIZE < 50_000 / 4 and n_trees(
        5_000_000
    ) < 5 * n_trees(50_000)


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_daily_profiles_are_assigned_to_nearest_centroid(
    spark, request, tables, target
):
    folder = request.getfixturevalue(tables)
    prices = run_sql(PRICES_SQL, folder).to_pandas()
    profiles = prices.pivot_table("lmp", ["node", "local_date"], "clock_hour").dropna()
    assignments = shapes.price_shape_clusters(spark, folder, target).toPandas()
    assignments = assignments.set_index(["node", "local_date"]).sort_index()
    assert assignments.index.equals(profiles.index)

    centroids = profiles.groupby(assignments.cluster_id).mean()
    assert list(centroids.index) == list(range(6))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments.cluster_id]
    )
    assert np.mean(distances.argmin(axis=1) == assignments.cluster_id) >= 0.98
    saved_centroids = [
        centroid
        for _, centroid in collect_sorted(Table(spark, f"{target}/centres").read())
    ]
    assert np.array(saved_centroids) == pytest.approx(centroids.to_numpy())


def test_clusters_are_independent_of_input_partitioning(spark, tiny):
    repartitioned = FrameWarehouse(
        energy_prices=open_source(spark, tiny).raw("energy_prices").repartition(7)
    )
    assert_same_rows(
        *(
            shapes.price_shape_clusters(spark, source)
            for source in (tiny, repartitioned)
        )
    )


@pytest.mark.parametrize("n_different", [1, 3, 6])
def test_rare_profiles_form_separate_clusters(spark, n_different):
    levels = [0.1] * 200 + [0.1 + n * 1e-7 for n in range(1, n_different)]
    profiles_df = spark.createDataFrame(
        [(n, [level] * 24) for n, level in enumerate(levels)], ["n", "profile"]
    )
    assignments_df, centroids = shapes.cluster_profiles(profiles_df, 6)
    assert len(centroids) == n_different
    assert {row.cluster_id for row in assignments_df.collect()} == set(
        range(n_different)
    )


@pytest.mark.parametrize("tables", ["tiny", "sample"])
@pytest.mark.parametrize("kind", FORECAST_JOBS)
def test_models_beat_hourly_mean_baseline_on_holdout_set(
    spark, request, tables, kind, target
):
    folder = request.getfixturevalue(tables)
    is_price_model = kind is forecast.PriceModel
    prices = run_sql(PRICES_SQL, folder).to_pandas().sort_values(["node", "ts_utc"])
    prices["truth"] = prices.lmp if is_price_model else (prices.lmp < 0).astype(float)
    is_test = prices.local_date >= date(2025, 1, 1)
    holdout = prices[is_test]
    baseline = holdout.clock_hour.map(
        prices[~is_test].groupby("clock_hour").truth.mean()
    )

    nodes, timestamps, actual, predicted = zip(
        *collect_sorted(FORECAST_JOBS[kind](spark, folder, target))
    )
    assert (list(nodes), list(timestamps)) == (list(holdout.node), list(holdout.ts_utc))
    assert np.array(actual, float) == pytest.approx(holdout.truth.to_numpy())
    errors = [
        np.mean(abs(holdout.truth - p) ** (1 if is_price_model else 2))
        for p in (predicted, baseline)
    ]
    assert errors[0] < errors[1]
    scores = kind.backtest_scores(spark, target).read().first()
    assert [scores.model_error, scores.baseline_error] == pytest.approx(errors)


@pytest.mark.parametrize("kind", FORECAST_JOBS)
def test_saved_model_reproduces_backtest_without_future_data(
    spark, messy, kind, target
):
    backtest_df = FORECAST_JOBS[kind](spark, messy, target).select(
        "node", "ts_utc", kind.output
    )
    model_path = kind.backtest_scores(spark, target).read().first().model_path

    dst_start_date = date(2025, 3, 9)
    prices_df = in_bounds_interval_prices(
        open_source(spark, messy).cleaned("energy_prices", "da")
    )
    history_df = prices_df.where(clock.local_date("ts_utc") < dst_start_date)
    predictions_df = kind.load(spark, model_path).predict_day(
        history_df, dst_start_date
    )
    assert predictions_df.count() == 23 * history_df.select("node").distinct().count()
    expected_df = backtest_df.join(predictions_df, ["node", "ts_utc"], "left_semi")
    assert expected_df.count() > 23
    assert_same_rows(
        predictions_df.join(backtest_df, ["node", "ts_utc"], "left_semi"), expected_df
    )


def test_predicts_for_unseen_node_and_hour(spark, market):
    source = market(
        energy_prices=[
            *hourly_prices("2024-05-01", [5, 7, NAN]),
            price("2025-02-01T18", -3, "NEW"),
        ]
    )
    assert forecast.day_ahead_price_forecast(spark, source).first().predicted_lmp == 6
    assert forecast.negative_price_classifier(spark, source).first().probability == 0


def test_factorization_recovers_synthetic_constraints_and_imputes_missing_values(
    spark, market, target
):
    rng = np.random.default_rng(0)
    exposures = rng.normal(size=(30, 3)) * [9, 6, 3]
    shadow_prices = rng.exponential(size=(3, 500)) * (rng.random((3, 500)) < 0.2)
    expected = exposures @ shadow_prices
    is_observed = rng.random(expected.shape) < 0.7
    start = to_utc("2024-05-01")
    rows = [
        price(start + timedelta(hours=h), 0, f"{n:02}", congestion_price=value)
        for (n, h), value in np.ndenumerate(np.where(is_observed, expected, NAN))
    ]
    patterns_df = congestion.congestion_patterns(
        spark, market(energy_prices=rows + rows[:99]), target, 3
    )

    fitted_exposures = patterns_df.toPandas().pivot(
        index="node", columns="pattern", values="exposure"
    )
    assert (
        fitted_exposures.corrwith(
            pd.DataFrame(exposures, fitted_exposures.index, fitted_exposures.columns)
        )
        > 0.95
    ).all()
    intensities = Table(spark, f"{target}/intensities").read().toArrow().to_pandas()
    reconstructed = fitted_exposures @ intensities.pivot(
        index="pattern", columns="ts_utc", values="intensity"
    )
    assert (reconstructed.to_numpy() - expected)[
        ~is_observed
    ].std() < 0.1 * expected.std()
    assert patterns_df.where("node = '00'").agg(F.sum("pattern_share")).first()[
        0
    ] == pytest.approx(1)
    fit_metrics = Table(spark, f"{target}/fit").read().first()
    assert (
        fit_metrics.explained_share > 0.99 and fit_metrics.rmse < 0.1 * expected.std()
    )


def test_regression_requires_net_load_variance_and_r_squared_requires_price_variance(
    spark, market
):
    hours = [f"2024-05-01T0{hour}" for hour in range(3)]
    series = {"flat": [0.1] * 3, "linear": [12, 14, 16], "once": [5]}
    source = market(
        energy_prices=[
            r
            for node, lmp in series.items()
            for r in hourly_prices("2024-05-01", lmp, node=node)
        ]
        + [price(hours[0], 0.1, "flat")] * 2,
        area_load=[
            area_reading(ts, load=1_000 * n + 1_300) for n, ts in enumerate(hours)
        ],
        fuel_mix=[area_reading(ts, solar=100, wind=200) for ts in hours],
    )
    flat, linear, single_point = collect_sorted(
        regressions.price_net_load_regression(spark, source)
    )
    assert flat == pytest.approx(("flat", 3, 0, 0.1, None))
    assert linear == pytest.approx(("linear", 3, 2, 10, 1))
    assert single_point == ("once", 1, None, None, None)


def test_revenue_fit_is_exact_and_null_when_not_unique(spark, market):
    features_by_day = {f"2024-05-0{n}": (n, 2 * n if n < 6 else 1) for n in range(1, 8)}
    day_slices = {"all": slice(None), "collinear": slice(5), "short": slice(3, None)}
    source = market(
        energy_prices=[
            row
            for d, (s, _) in features_by_day.items()
            for row in hourly_prices(d, [0] * 7 + [s], node="DGAP_CISO-APND")
        ],
        as_prices=[ancillary(day, r - 1, 1) for day, (_, r) in features_by_day.items()],
        index_revenue=[
            award(day, "ifm ru", resource, revenue=5 + 3 * s - 2 * r)
            for resource, day_slice in day_slices.items()
            for day, (s, r) in list(features_by_day.items())[day_slice]
        ],
    )
    fitted, collinear, short = collect_sorted(
        regressions.revenue_driver_regression(spark, source)
    )
    assert fitted == pytest.approx(("all", 7, 5, 3, -2))
    assert (collinear[1:], short[1:]) == ((5, None, None, None), (4, None, None, None))


@pytest.mark.parametrize(
    "job",
    [
        shapes.price_shape_clusters,
        forecast.day_ahead_price_forecast,
        forecast.negative_price_classifier,
        congestion.congestion_patterns,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []

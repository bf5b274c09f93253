"""The models: their accuracy on held-out rows, computed apart from them, and that nothing leaks."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import col, expr, lit, when

from sensorlake.crosscheck import with_shared_ctes
from sensorlake.plans.models.alert_likelihood import score_recent_events
from sensorlake.plans.models.anomaly_scores import score_readings
from sensorlake.plans.models.battery_fill import estimate_battery
from sensorlake.plans.models.forecast import forecast_last_week
from sensorlake.plans.models.segments import segment_devices
from sensorlake.plans.silver.frames import RawTelemetry
from sensorlake.sources.scratch import materialise
from tests.building import at, build_clean_events, event
from tests.comparing import assert_same_rows, run_sql, to_tuples

HOLDOUT_FILTER = "event_id LIKE '%0'"


@pytest.fixture(scope="module")
def events(spark, medium_dir):
    return materialise(RawTelemetry(spark, medium_dir).events(), "events")


@pytest.fixture(scope="module")
def devices(spark, medium_dir):
    return materialise(RawTelemetry(spark, medium_dir).devices(), "devices")


@pytest.fixture(scope="module")
def exact(medium_dir):
    """The same events from SQL, with their ``age`` in days."""
    query = "SELECT *, max(event_date) OVER () - event_date AS age FROM repaired"
    return run_sql(with_shared_ctes(query), medium_dir).to_pandas()


def to_pandas(rows):
    return rows.toArrow().to_pandas()


def _within_cluster_sum_of_squares(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()


def test_segments_are_compact_and_do_not_depend_on_the_layout(events, exact):
    found = to_pandas(segment_devices(events)).set_index("device_id").sort_index()
    measures = ["alert_flag", "temperature_c", "battery_pct", "signal_strength"]
    by_device = exact.assign(alert_flag=exact.alert_flag.eq(True)).groupby("device_id")
    features = by_device[measures].mean()
    np.testing.assert_allclose(found.drop(columns="segment"), features)

    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centres = points.groupby(found.segment).mean()
    assert list(centres.index) == [0, 1, 2, 3, 4]
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == found.segment).mean() >= 0.98
    fifths = [
        pd.qcut(points[it].rank(method="first"), 5, labels=False) for it in measures
    ]
    assert _within_cluster_sum_of_squares(points, found.segment) < min(
        _within_cluster_sum_of_squares(points, it) for it in fifths
    )

    again = segment_devices(events.repartition(5)).select("device_id", "segment")
    assert_same_rows(again, found.segment.items())


def test_segments_are_fitted_over_many_tasks_however_few_the_devices(
    spark, monkeypatch
):
    tasks, fit = [], KMeans.fit

    def recorded(k_means, points):
        tasks.append(points.rdd.getNumPartitions())
        return fit(k_means, points)

    monkeypatch.setattr(KMeans, "fit", recorded)
    segment_devices(
        build_clean_events(spark, [event(), event(device_id="DEV_2", battery_pct=9.0)])
    )
    assert tasks == [64]


def test_fewer_devices_than_segments_are_still_segmented(spark):
    alone = build_clean_events(spark, [event(temperature_c=None)])
    assert to_tuples(segment_devices(alone)) == [("DEV_1", 0.0, None, 50.0, -60.0, 0)]
    pair = build_clean_events(
        spark, [event(), event(device_id="DEV_2", battery_pct=9.0, alert_flag=True)]
    )
    assert {row.segment for row in segment_devices(pair).collect()} == {0, 1}


def _log_loss(is_alert, probability):
    return -np.log(np.where(is_alert, probability, 1 - probability)).mean()


def test_alert_chances_beat_the_base_rate_without_seeing_recent_alerts(
    events, devices, exact
):
    result = score_recent_events(events, devices)
    scored = to_pandas(result.predictions)
    assert sorted(scored.event_id) == sorted(exact.event_id[exact.age < 3])

    alerts = scored.is_alert.sum()
    ranks = scored.probability.rank()
    auc = (ranks[scored.is_alert].mean() - (alerts + 1) / 2) / (len(scored) - alerts)
    log_loss = _log_loss(scored.is_alert, scored.probability)
    assert result.scores == pytest.approx({"auc": auc, "log_loss": log_loss})
    assert auc >= 0.65
    assert log_loss < _log_loss(
        scored.is_alert, exact.alert_flag[exact.age >= 3].eq(True).mean()
    )

    is_earlier = col("event_date") <= exact.event_date[exact.age >= 3].max()
    labels = ("alert_flag", "alert_type")
    blind = events.withColumns({it: when(is_earlier, col(it)) for it in labels})
    chances = to_pandas(score_recent_events(blind, devices).predictions).probability
    np.testing.assert_allclose(sorted(chances), sorted(scored.probability), atol=1e-6)


def test_alert_chances_are_even_without_training_events(spark, devices):
    recent = build_clean_events(spark, [event(temperature_c=None, device_id=None)])
    assert score_recent_events(recent, devices).predictions.first().probability == 0.5


def test_battery_estimates_halve_the_error_without_seeing_held_out_levels(
    events, exact
):
    result = estimate_battery(events, expr(HOLDOUT_FILTER))
    estimates = to_pandas(result.predictions)
    named = exact[exact.device_id.notna()]
    measured = named[named.battery_pct.between(0, 100)]
    is_held_out = measured.event_id.str.endswith("0")
    test = measured[is_held_out]
    training = measured[~is_held_out]
    assert len(estimates) == len(test) + named.battery_pct.isna().sum()
    assert estimates.estimate_pct.between(0, 100).all()

    medians = test.site_id.map(training.groupby("site_id").battery_pct.median())
    baseline = (
        (medians.fillna(training.battery_pct.median()) - test.battery_pct).abs().mean()
    )
    error = (estimates.estimate_pct - estimates.actual_pct).abs().mean()
    assert result.scores == pytest.approx(
        {"model_error": error, "baseline_error": baseline}, 0.01
    )
    assert error <= baseline / 2

    spoiled = expr(
        f"if({HOLDOUT_FILTER} AND battery_pct BETWEEN 0 AND 100, 0, battery_pct)"
    )
    blind = estimate_battery(
        events.withColumn("battery_pct", spoiled), expr(HOLDOUT_FILTER)
    )
    assert_same_rows(
        blind.predictions.drop("actual_pct"), result.predictions.drop("actual_pct")
    )


def test_a_device_without_any_level_takes_the_median_of_its_site_or_of_all(spark):
    known = [
        event(battery_pct=10.0),
        *(event(site_id="B", battery_pct=80.0) for _ in range(2)),
    ]
    wanted = [
        event(device_id=it, site_id=it, battery_pct=None) for it in ("SITE_1", "C")
    ]
    estimates = estimate_battery(
        build_clean_events(spark, known + wanted), lit(False)
    ).predictions
    assert_same_rows(
        estimates.select("device_id", "estimate_pct"), [("SITE_1", 10.0), ("C", 80.0)]
    )


def test_the_forecast_beats_the_daily_mean_without_seeing_the_last_week(events, exact):
    result = forecast_last_week(events)
    forecast = to_pandas(result.predictions)
    daily_means = exact[exact.age >= 7].groupby("site_id").size() / (
        exact.age.max() - 6
    )
    actual = exact[exact.age < 7].groupby(["site_id", "event_date"]).size()
    assert len(forecast) == 7 * len(daily_means)
    for row in forecast.itertuples():
        assert row.actual_events == actual.get((row.site_id, row.date), 0)

    error = (forecast.forecast_events - forecast.actual_events).abs().sum()
    baseline = (forecast.site_id.map(daily_means) - forecast.actual_events).abs().sum()
    assert result.scores == pytest.approx(
        {"model_error": error, "baseline_error": baseline}
    )
    assert error <= 0.9 * baseline

    busier = events.union(events.where(col("event_date") >= forecast.date.min()))
    blind = forecast_last_week(busier).predictions
    assert_same_rows(
        blind.drop("actual_events"), result.predictions.drop("actual_events")
    )


def test_there_is_no_forecast_without_earlier_weeks(spark):
    assert forecast_last_week(
        build_clean_events(spark, [event(), event(at(days=6))])
    ).predictions.isEmpty()


def test_readings_are_judged_for_their_device_and_hour_and_together(spark, devices):
    random = Random(5)

    def reading(name, device_id, hour, warmth, signal):
        usual = {"freezer": -20, "office": 22}[device_id] + (
            8 if hour % 24 >= 12 else 0
        )
        readings = {"temperature_c": usual + warmth, "signal_strength": -60 + signal}
        return event(at(hours=hour), event_id=name, device_id=device_id, **readings)

    # In these made-up readings, the signal follows the temperature closely.
    ordinary = [
        reading("ordinary", device_id, hour, warmth, warmth + random.gauss(0, 0.2))
        for device_id in ("freezer", "office")
        for hour in range(24 * 40)
        for warmth in [random.uniform(-2, 2)]
    ]
    planted = [
        reading("thawed", "freezer", 3, warmth=15, signal=0),
        reading("warm at night", "office", 3, warmth=8, signal=0),
        reading("rare combination", "office", 3, warmth=2, signal=-2),
    ]
    blank = event(
        event_id="blank", temperature_c=None, battery_pct=None, signal_strength=None
    )
    scores = to_pandas(
        score_readings(build_clean_events(spark, [*ordinary, *planted, blank]), devices)
    )

    assert len(scores) == len(ordinary) + len(planted) + 1
    ranked = scores.sort_values("anomaly_score", ascending=False)
    assert list(ranked.event_id[:3]) == [it["event_id"] for it in planted]
    assert ranked.most_unusual.iloc[0] == "temperature_c"
    assert tuple(ranked.iloc[-1][["event_id", "anomaly_score"]]) == ("blank", 0)

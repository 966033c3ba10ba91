"""Evaluate models on held-out data or against the exact optimum."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ringdesk.models.attribution import infer_agents
from ringdesk.models.factors import FactorModel
from ringdesk.plans import models
from ringdesk.plans.catalog import QUERIES
from ringdesk.plans.logs import Logs
from ringdesk.plans.models import CUTOFF
from ringdesk.processing.enrichment import attribute_calls_to_agents
from ringdesk.sources.schemas import (
    DURATION_COL,
    PICKUP_TIME_COL,
    RING_TIME_COL,
    STATION_COL,
    WAIT_TIME_COL,
)
from tests.support import (
    make_action,
    assert_rows_equal,
    at,
    make_call,
    frame,
    add_seconds,
    parametrize_queries,
    run_named_sql,
    to_pandas,
    write_tables,
)


def credited(data_dir: str) -> pd.DataFrame:
    return run_named_sql(data_dir, "assigned_calls").dropna(subset="agent_id")


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


@parametrize_queries("call_volume_forecast")
def test_forecast_beats_per_centre_mean_baseline(result, folder, data):
    series = run_named_sql(folder, "centre_hourly_series")
    forecast = result.to_pandas()
    train_means = series[series.hour_start < CUTOFF].groupby("centre_id").calls.mean()
    joined = forecast.merge(series, on=["centre_id", "hour_start"])
    assert (
        len(joined) == 168 * len(train_means)
        and (joined.actual_calls == joined.calls).all()
    )
    assert np.allclose(joined.baseline_calls, train_means[joined.centre_id])
    assert joined.predicted_calls.between(0, 1e6).all()
    if data == "sample_data":
        squared_error = ((joined.predicted_calls - joined.calls) ** 2).sum()
        assert (
            squared_error <= 0.9 * ((joined.baseline_calls - joined.calls) ** 2).sum()
        )


@parametrize_queries("handle_time_model")
def test_handle_time_model_beats_median_baseline(result, folder, data):
    calls = credited(folder).query(f"{DURATION_COL} >= 0")
    is_train = calls[PICKUP_TIME_COL] < CUTOFF
    predictions = result.to_pandas()
    assert sorted(predictions.actual_seconds) == sorted(calls[~is_train][DURATION_COL])
    assert predictions.predicted_seconds.between(0, 1e9).all()
    if data == "sample_data":
        log_actual = np.log1p(predictions.actual_seconds)
        log_mae = abs(np.log1p(predictions.predicted_seconds) - log_actual).mean()
        assert (
            log_mae
            <= 0.95
            * abs(np.log1p(calls[is_train][DURATION_COL].median()) - log_actual).mean()
        )


@parametrize_queries("slow_answer_risk")
def test_slow_answer_risk_is_calibrated_and_meets_auc_threshold(result, folder, data):
    calls = run_named_sql(folder, "calls_cleaned").query(f"{WAIT_TIME_COL} >= 0")
    predictions = result.to_pandas()
    is_slow = predictions.is_slow
    probability = predictions.slow_probability
    assert sorted(is_slow) == sorted(
        calls[calls[RING_TIME_COL] >= CUTOFF][WAIT_TIME_COL] > 15
    )
    assert probability.between(0, 1).all()
    if data == "sample_data":
        roc_auc = (probability.rank()[is_slow].mean() - (is_slow.sum() + 1) / 2) / (
            ~is_slow
        ).sum()
        assert roc_auc >= 0.6
        assert probability.mean() == pytest.approx(is_slow.mean(), abs=0.07)


@parametrize_queries("missing_logout_estimate")
def test_session_duration_estimates_beat_median_baseline(result, folder, data):
    candidates = run_named_sql(folder, "session_candidates")
    sessions = candidates[~(candidates.logout_time <= candidates.login_time)]
    durations = (sessions.logout_time - sessions.login_time).dt.total_seconds()
    has_logout = sessions.next_action == "logout"
    before_cutoff = sessions.login_time < CUTOFF
    estimates = result.to_pandas()
    held_out, imputed = (
        estimates[estimates.role == role] for role in ("test", "repair")
    )
    assert sorted(held_out.actual_seconds) == sorted(
        durations[has_logout & ~before_cutoff]
    )
    assert len(imputed) == (~has_logout).sum() and imputed.actual_seconds.isna().all()
    assert (estimates.predicted_seconds > 0).all()
    if data == "sample_data":
        mae = abs(held_out.predicted_seconds - held_out.actual_seconds).mean()
        train_median = durations[has_logout & before_cutoff].median()
        assert mae <= 0.95 * abs(train_median - held_out.actual_seconds).mean()


@pytest.mark.parametrize(
    "name, outcome",
    [
        ("handle_time_model", "actual_seconds"),
        ("slow_answer_risk", "is_slow"),
    ],
)
def test_predictions_have_no_target_leakage(spark, tmp_path, name, outcome):
    train_rows = [
        make_call("c", add_seconds(n * 5000), wait=n % 30, duration=50 + n)
        for n in range(100)
    ]

    def predict(subdir, seconds):
        wait = seconds if outcome == "is_slow" else 0
        test_call = make_call(
            "new", add_seconds(wait, "2025-09-23 10:00"), wait=wait, duration=seconds
        )
        activity = [make_action("A", at("00:00"), "login")]
        data_dir = write_tables(
            tmp_path / subdir,
            call_log=[*train_rows, test_call],
            agent_activity=activity,
        )
        return QUERIES[name](spark, data_dir).drop(outcome)

    assert_rows_equal(predict("quick", 1), predict("slow", 900))


def test_saved_model_round_trips_and_predicts_mean_for_unseen_levels(spark, tmp_path):
    train_df = frame(
        spark, [("a", 1.0), ("b", 3.0)] * 200, {"level_of": "string", "y": "double"}
    )
    model = FactorModel.fit(train_df, F.col("y"), ["level_of"])
    model.save(str(tmp_path))
    test_df = frame(spark, [("a",), ("b",), ("new",), (None,)], {"level_of": "string"})
    predictions = dict(
        FactorModel.load(spark, str(tmp_path)).predict(test_df, "y").collect()
    )
    assert predictions == dict(model.predict(test_df, "y").collect())
    assert predictions == pytest.approx({"a": 1, "b": 3, "new": 2, None: 2}, abs=0.01)


@parametrize_queries("adjusted_handle_time")
def test_pace_factors_match_closed_form_solution(result, folder):
    calls = credited(folder).query(f"{DURATION_COL} > 0")
    agent_stations = calls.assign(
        y=np.log(calls[DURATION_COL]) - np.log(calls[DURATION_COL]).mean()
    )
    agent_stations = (
        agent_stations.groupby(["agent_id", STATION_COL])
        .y.agg(["size", "sum"])
        .reset_index()
    )
    design_matrix = pd.get_dummies(
        agent_stations[["agent_id", STATION_COL]],
        ["agent", "station"],
        ":",
        dtype=float,
    )
    gram_matrix = design_matrix.T @ design_matrix.mul(agent_stations["size"], axis=0)
    effects = np.linalg.solve(
        gram_matrix + 0.1 * np.diag(np.diag(gram_matrix)),
        design_matrix.T @ agent_stations["sum"],
    )
    actual = result.to_pandas()
    assert len(actual) == len(effects)
    actual = actual.set_index(actual.member_kind + ":" + actual.member_id).loc[
        design_matrix.columns
    ]
    assert list(actual.calls) == list(np.diag(gram_matrix))
    assert np.allclose(actual.pace_factor, np.exp(effects), rtol=1e-3, atol=0)


@parametrize_queries("agent_segments")
def test_agents_are_assigned_to_nearest_segment_centroid(result, folder):
    calls = credited(folder).query(f"{DURATION_COL} >= 0 and {WAIT_TIME_COL} >= 0")
    means = (
        np.log1p(calls[[DURATION_COL, WAIT_TIME_COL]]).groupby(calls.agent_id).mean()
    )
    actual = result.to_pandas().set_index("agent_id").sort_index()
    assert np.allclose(actual[["log_handle", "log_wait"]], means, rtol=1e-9)
    assert set(actual.segment) == {0, 1, 2, 3}
    points = (means - means.mean()) / means.std(ddof=0)
    sq_distances = squared_distances(
        points.to_numpy(), points.groupby(actual.segment).mean().to_numpy()
    )
    assert (sq_distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert sq_distances.min(axis=1).sum() <= 0.45 * (points.to_numpy() ** 2).sum()


@parametrize_queries("demand_zones")
def test_demand_zone_clustering_converges(result, folder):
    calls = run_named_sql(folder, "centre_calls").query(
        "abs(latitude) <= 90 and abs(longitude) <= 180"
    )
    calls_by_centre = calls.query("latitude != 0 or longitude != 0").groupby(
        "centre_id"
    )
    zones_by_centre = result.to_pandas().sort_values("zone_no").groupby("centre_id")
    assert len(zones_by_centre) == len(calls_by_centre)
    for centre_id, zones in zones_by_centre:
        points = calls_by_centre.get_group(centre_id)[["latitude", "longitude"]]
        centroids = zones[["zone_latitude", "zone_longitude"]].to_numpy()
        assert list(zones.zone_no) == [1, 2, 3, 4, 5][: len(points.drop_duplicates())]
        assert centroids.tolist() == sorted(centroids.tolist())
        sq_distances = squared_distances(points.to_numpy(), centroids)
        labels = sq_distances.argmin(axis=1)
        assert list(zones.calls) == list(np.bincount(labels)) and zones.calls.min() >= 1
        assert set(zones.centre_calls) == {len(points)}
        updated_inertia = (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )
        assert updated_inertia >= 0.98 * sq_distances.min(axis=1).sum() - 1e-9


def test_injected_station_day_anomalies_rank_highest(spark, tmp_path):
    rng, rows = np.random.default_rng(3), []
    for station in ("S1", "S2", "S3"):
        for day in range(20):
            call_count = 150 if (station, day) == ("S1", 4) else rng.poisson(30)
            scale = 15 if (station, day) == ("S2", 9) else 1
            durations = scale * rng.integers(30, 200, call_count)
            rows += [
                make_call("c", add_seconds(86_400 * day), station, duration=int(d))
                for d in durations
            ]
    rows += [
        make_call("c", at("1970-01-01 00:00"), "seen once"),
        make_call("c", at("10:00"), None),
    ]
    station_days = models.station_day_anomalies(
        spark, write_tables(tmp_path, call_log=rows)
    )
    assert station_days.count() == 61
    assert_rows_equal(
        station_days.where("anomaly_rank <= 2").select(
            "station_id", F.day("work_date"), "main_reason"
        ),
        [("S1", 5, "call_volume"), ("S2", 10, "handle_time")],
    )


def test_zero_call_day_ranks_highest_and_new_stations_use_global_baseline(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    rows = [make_call("stray", at("1970-01-01 00:00"))]
    for day in {*range(20)} - {7}:
        rows += [make_call("c", add_seconds(86_400 * day))] * rng.poisson(100)
    rows += [make_call("c", add_seconds(0), "new", duration=3 * 3600)] * 100
    station_days = models.station_day_anomalies(
        spark, write_tables(tmp_path, call_log=rows)
    ).collect()
    assert len(station_days) == 22 and not any(row.faulty_calls for row in station_days)
    (top_anomaly,) = (row for row in station_days if row.anomaly_rank == 1)
    assert (top_anomaly.work_date.day, top_anomaly.calls, top_anomaly.main_reason) == (
        8,
        0,
        "call_volume",
    )
    (new_station,) = (row for row in station_days if row.station_id == "new")
    assert new_station.main_reason == "handle_time" and new_station.anomaly_score > 3


def test_handle_time_model_does_not_clip_long_durations(spark, tmp_path):
    rows = [
        make_call("c", add_seconds(86_400 * day), duration=5 * 3600)
        for day in range(23)
    ]
    data_dir = write_tables(
        tmp_path,
        call_log=rows,
        agent_activity=[make_action("A", add_seconds(0), "login")],
    )
    predictions = to_pandas(models.handle_time_model(spark, data_dir)).predicted_seconds
    assert list(predictions) == pytest.approx([5 * 3600] * 2, rel=1e-3)


def test_inference_uses_evidence_from_full_shifts_and_same_centre(spark, tmp_path):
    def make_shift(agent, station, start, end):
        events = {"login": start, "logout": end}
        return [
            make_action(agent, at(ts), action, station) for action, ts in events.items()
        ]

    yesterday = "2025-08-31 09:00", "2025-08-31 11:00"
    activity = [
        *make_shift("long shift", "S1", "06:00", "18:00"),
        *make_shift("neighbour", "S2", "09:00", "11:00"),
        make_action("unseen", at("01:00"), "logout", "S3"),
        *make_shift("roamer", "unlisted", *yesterday),
        *make_shift("roamer", "also unlisted", "09:00", "11:00"),
        *make_shift("traveller", "S4", *yesterday),
        *make_shift("traveller", "S5", "07:00", "09:58"),
    ]
    calls = [
        make_call(station, at("10:00"), station) for station in ("S3", "unlisted", "S4")
    ]
    data_dir = write_tables(
        tmp_path,
        call_log=[*calls, make_call("S1", at("18:02"))],
        agent_activity=activity,
        stations=[
            (f"S{i}", centre_id, None) for i, centre_id in enumerate([1, 2, 2, 4, 5], 1)
        ],
    )
    inferred_df = models.unassigned_agent_inference(spark, data_dir)
    assert_rows_equal(
        inferred_df.select("call_id", "inferred_agent_id", "evidence", "confidence"),
        [
            ("S1", "long shift", "handover", 1.0),
            ("S3", "neighbour", "on_duty_in_centre", 1.0),
            ("unlisted", "roamer", "on_duty_elsewhere", 1.0),
            ("S4", "traveller", "habit", 1.0),
        ],
    )


def test_agent_inference_meets_accuracy_threshold_on_held_out_sessions(
    spark, sample_data
):
    logs = Logs(spark, sample_data)
    is_held_out = (F.hash(*logs.sessions.columns) % 20 == 0) & F.col(
        "logout_time"
    ).isNotNull()
    calls = attribute_calls_to_agents(
        logs.calls, logs.sessions.where(is_held_out)
    ).dropna(subset="call_id")
    predictions = to_pandas(
        infer_agents(calls, logs.sessions.where(~is_held_out), logs.directory)
    )
    ground_truth = to_pandas(calls).groupby("call_id").agent_id.first()
    # Exclude the shared station, where each call is attributed to all of its many agents.
    eval_rows = predictions[
        predictions[STATION_COL] != predictions[STATION_COL].mode()[0]
    ]
    assert (
        eval_rows.inferred_agent_id == eval_rows.call_id.map(ground_truth)
    ).mean() >= 0.75
    assert predictions.confidence.dropna().between(0, 1).all()


@parametrize_queries("unassigned_agent_inference", on=["odd_data"])
def test_inference_returns_one_row_per_unassigned_call(result, folder):
    assert (
        result.num_rows == run_named_sql(folder, "assigned_calls").agent_id.isna().sum()
    )

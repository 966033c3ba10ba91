"""Forecasting, estimation and clustering. Predictive models are scored on a time-based holdout."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.analytics.waiting import TARGET_WAIT_SECONDS
from ringdesk.functions.clock import time_literal
from ringdesk.models import calls, clusters
from ringdesk.models.anomalies import score_station_day_anomalies
from ringdesk.models.attribution import infer_agents
from ringdesk.models.factors import FactorModel
from ringdesk.models.forecast import forecast_volume
from ringdesk.models.pace import fit_pace_factors
from ringdesk.models.rota import build_weekly_rota
from ringdesk.models.session_length import estimate_lengths
from ringdesk.models.uncertainty import bootstrap_score_intervals
from ringdesk.plans.logs import Logs, resolve_output_dir
from ringdesk.plans.workload import (
    REPORT_PERIOD,
    centre_hourly_series,
    erlang_c_staffing,
)
from ringdesk.processing.enrichment import profile_calls, compute_call_weights
from ringdesk.processing.sessions import build_valid_sessions, link_activity
from ringdesk.processing.unassigned import expand_unassigned_rows
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import (
    DURATION_COL,
    PICKUP_TIME_COL,
    RING_TIME_COL,
    STATION_COL,
    WAIT_TIME_COL,
)
from ringdesk.sources.scratch import materialize

# Default train/test cutoff: models are trained on data before this time.
CUTOFF = datetime(2025, 9, 22)


def call_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    period: tuple[date, date] = REPORT_PERIOD,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Return forecast and actual hourly call volume per centre from the cutoff onwards."""
    return forecast_volume(centre_hourly_series(spark, data_dir, period), cutoff)


def weekly_rota_job(
    spark: SparkSession,
    data_dir: str,
    shift_hours: int = 6,
    share: float = 0.9,
    seconds: int = 15,
) -> DataFrame:
    """Build a repeating weekly rota per centre, covering all busy hours with the fewest shifts."""
    return build_weekly_rota(
        erlang_c_staffing(spark, data_dir, share, seconds), shift_hours
    )


def handle_time_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Fit and save a handle time model, then score calls from the cutoff onwards."""
    columns = ["call_id", "agent_id", STATION_COL, PICKUP_TIME_COL, DURATION_COL]
    attributed_calls = materialize(Logs(spark, data_dir).credited().select(*columns))
    valid_calls = attributed_calls.filter(F.col(DURATION_COL) >= 0)
    is_train = F.col(PICKUP_TIME_COL) < time_literal(cutoff)
    model = _save_and_reload(
        spark, store_dir, calls.fit_handle_time(valid_calls.filter(is_train))
    )
    predictions = calls.predict_handle_time(model, valid_calls.filter(~is_train))
    return predictions.withColumnRenamed(DURATION_COL, "actual_seconds")


def slow_answer_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Fit and save a slow-answer model, then score calls from the cutoff onwards."""
    logs = Logs(spark, data_dir)
    valid_calls = logs.calls.filter(F.col(WAIT_TIME_COL) >= 0).select(
        "call_id", STATION_COL, RING_TIME_COL, WAIT_TIME_COL
    )
    features = materialize(calls.with_ring_context(valid_calls, logs.timed_log))
    is_train = F.col(RING_TIME_COL) < time_literal(cutoff)
    model = _save_and_reload(
        spark, store_dir, calls.fit_slow_answer(features.filter(is_train))
    )
    is_slow = (F.col(WAIT_TIME_COL) > TARGET_WAIT_SECONDS).alias("is_slow")
    predictions = calls.predict_slow_answer(model, features.filter(~is_train))
    return predictions.select(
        "call_id", STATION_COL, RING_TIME_COL, is_slow, "slow_probability"
    )


def missing_logout_estimate(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate the duration of sessions with no logout, and of holdout sessions for validation."""
    sessions = build_valid_sessions(link_activity(Logs(spark, data_dir).activity))
    return estimate_lengths(sessions, cutoff)


def agent_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each agent's absolute productivity."""
    return bootstrap_score_intervals(Logs(spark, data_dir).credited())


def adjusted_handle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effect of each agent and station on handle time."""
    return fit_pace_factors(Logs(spark, data_dir).credited())


def staffing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of agents and stations that share work."""
    return clusters.find_staffing_pools(Logs(spark, data_dir).sessions)


def agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four segments by handle time and speed of answer."""
    return clusters.segment_agents(Logs(spark, data_dir).credited())


def demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each centre's call locations into five zones."""
    return clusters.cluster_call_locations(Logs(spark, data_dir).centre_calls())


def station_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station-days by their deviation from the station's baseline."""
    logs = Logs(spark, data_dir)
    return score_station_day_anomalies(logs.calls, logs.activity)


def unassigned_agent_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely agent for each unassigned processed call."""
    logs = Logs(spark, data_dir)
    sessions, profile = run_concurrently(
        spark,
        lambda: materialize(build_valid_sessions(link_activity(logs.activity))),
        lambda: profile_calls(logs.calls),
    )
    weighted_calls = compute_call_weights(
        logs.calls, sessions.drop("observed"), logs.known, profile
    )
    return infer_agents(
        expand_unassigned_rows(weighted_calls), sessions, logs.directory
    )


def _save_and_reload(
    spark: SparkSession, store_dir: str | None, model: FactorModel
) -> FactorModel:
    output_dir = resolve_output_dir(spark, store_dir)
    model.save(output_dir)
    return FactorModel.load(spark, output_dir)

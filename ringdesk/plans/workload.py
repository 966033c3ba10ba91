"""Queries for call traffic, peak load, wait times and staffing requirements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringdesk.analytics import centres, traffic, waiting
from ringdesk.jobs import daily_sketches
from ringdesk.jobs.insights import run_busy_hours_job
from ringdesk.plans.logs import Logs, open_store, resolve_output_dir
from ringdesk.sources.csv_files import write_csv

# Default date range (inclusive) for the hourly series.
REPORT_PERIOD = (date(2025, 9, 1), date(2025, 9, 28))


def busy_hours_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the processed table as CSV, run the busy-hours job on it and return both series."""
    output_dir = resolve_output_dir(spark, store_dir)
    write_csv(Logs(spark, data_dir).processed(), f"{output_dir}/processed_calls")
    return run_busy_hours_job(spark, f"{output_dir}/processed_calls", output_dir)


def traffic_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call count, mean handle time, mean staffing and Erlangs per agent."""
    return traffic.hourly_load(_load_hourly_totals(spark, data_dir))


def traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily call count, mean handle time, mean staffing and Erlangs per agent."""
    return traffic.daily_load(_load_hourly_totals(spark, data_dir))


def traffic_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly time series of Erlangs per agent for plotting."""
    hourly_load = traffic_hourly(spark, data_dir).withColumnRenamed(
        "period_start", "hour_start"
    )
    return hourly_load.dropna(subset="hour_start").select("hour_start", "erlangs")


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank mean and peak load by weekday and hour."""
    return traffic.compute_weekly_load_profile(_load_hourly_totals(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, agents, handle time and wait time by station, centre, region and overall."""
    logs = Logs(spark, data_dir)
    return traffic.build_management_rollup(logs.assigned(), logs.directory)


def hourly_load_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly occupancy as the ratio of talk time to agent time on duty."""
    logs = Logs(spark, data_dir)
    return traffic.compute_time_weighted_load(logs.calls, logs.sessions)


def station_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours in which a station's load exceeded one Erlang per logged-in agent."""
    logs = Logs(spark, data_dir)
    return traffic.find_overload_episodes(logs.calls, logs.sessions)


def centre_hourly_series(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORT_PERIOD
) -> DataFrame:
    """Build a gap-filled hourly series per centre, with a moving average and a one-week lag."""
    logs = Logs(spark, data_dir)
    return centres.build_hourly_series(logs.centre_calls(), logs.directory, *period)


def volume_surge_hours(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORT_PERIOD
) -> DataFrame:
    """Detect hours when a centre's call volume far exceeded its baseline for that time of day."""
    return centres.detect_surge_hours(centre_hourly_series(spark, data_dir, period))


def daily_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per centre and day."""
    return centres.find_busiest_hours(Logs(spark, data_dir).centre_calls())


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per centre and day."""
    return centres.compute_peak_concurrency(Logs(spark, data_dir).centre_calls())


def erlang_c_staffing(
    spark: SparkSession, data_dir: str, share: float = 0.9, seconds: int = 15
) -> DataFrame:
    """Estimate agents needed per centre and hour to answer `share` of calls within `seconds`."""
    return centres.estimate_required_staffing(
        Logs(spark, data_dir).centre_calls(), share, seconds
    )


def wait_by_queue_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise wait times by queue depth (calls already ringing in the same centre)."""
    return waiting.compute_waits_by_queue_depth(Logs(spark, data_dir).centre_calls())


def service_level_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly service level, including unanswered calls in the denominator."""
    return waiting.compute_service_levels(Logs(spark, data_dir).timed_log)


def station_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and tail percentiles of wait and handle time per station."""
    return waiting.compute_station_percentiles(Logs(spark, data_dir).calls)


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time percentiles per centre, by day and overall."""
    return waiting.estimate_wait_percentiles(Logs(spark, data_dir).centre_calls())


def approx_distinct_rolling(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct calls and agents per day and week."""
    store = open_store(spark, store_dir)
    daily_sketches.write_daily_sketches(store, Logs(spark, data_dir).assigned())
    return daily_sketches.estimate_rolling_distinct_counts(store)


def _load_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.aggregate_hourly_totals(
        Logs(spark, data_dir).weighed_with_staff(), "row_count"
    )

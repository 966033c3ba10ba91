"""Queries for call cleaning, enrichment and unassigned call reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringdesk.jobs.enrich import profile_log, run_enrich_job, stage_counts
from ringdesk.plans.logs import Logs, resolve_output_dir
from ringdesk.processing import unassigned
from ringdesk.processing.enrichment import (
    session_count_deltas,
    staff_by_second,
    compute_call_weights,
    with_staff_on_shift,
)
from ringdesk.processing.stations import drop_unknown_stations, get_rejected_calls
from ringdesk.session import run_concurrently
from ringdesk.sources.csv_files import read_csv
from ringdesk.sources.schemas import (
    CALL_LOG,
    PICKUP_TIME_COL,
    PROCESSED_CALLS,
    RING_TIME_COL,
    STATION_COL,
    WAIT_TIME_COL,
)
from ringdesk.sources.scratch import materialize
from ringdesk.sources.tables import read_parquet, write_parquet


def enrich_calls_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export both logs as CSV, run the main batch job on them, and read back its output table."""
    logs = Logs(spark, data_dir)
    input_paths = run_concurrently(
        spark, lambda: logs.export("call_log"), lambda: logs.export("agent_activity")
    )
    output_dir = resolve_output_dir(spark, store_dir)
    result = run_enrich_job(
        spark, *input_paths, output_dir, exact_input=True, gzip=True
    )
    return read_csv(spark, result.processed_path, PROCESSED_CALLS, exact=True)


def calls_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the processed call table directly, enriching calls with agent and staffing data."""
    return Logs(spark, data_dir).processed()


def calls_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete call records with local ring and pickup times, duration and wait time."""
    return Logs(spark, data_dir).calls


def epoch_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every call's ring and pickup time from epoch seconds or milliseconds to local time."""
    return Logs(spark, data_dir).timed_log.select(
        "call_id", RING_TIME_COL, PICKUP_TIME_COL
    )


def call_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned call's wait time from ring to pickup, in seconds."""
    return Logs(spark, data_dir).calls.select("call_id", WAIT_TIME_COL)


def calls_valid_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw calls, excluding those at stations that never appear in the activity log."""
    logs = Logs(spark, data_dir)
    return drop_unknown_stations(logs.call_log, logs.known)


def calls_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each call at a known station to every agent logged in there at pickup time."""
    return (
        Logs(spark, data_dir)
        .assigned()
        .select("call_id", STATION_COL, PICKUP_TIME_COL, "agent_id")
    )


def calls_on_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned call with the active session count across all stations at pickup time."""
    logs = Logs(spark, data_dir)
    profile = logs.profile(logs.calls)
    staff_counts = staff_by_second(profile, session_count_deltas(logs.sessions))
    return with_staff_on_shift(
        logs.calls.select("call_id", PICKUP_TIME_COL), staff_counts, profile
    )


def call_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine the calls that the batch job drops, in a table partitioned by reason."""
    logs = Logs(spark, data_dir)
    quarantine_path = f"{resolve_output_dir(spark, store_dir)}/rejected_calls"
    write_parquet(
        get_rejected_calls(logs.call_log, logs.known),
        quarantine_path,
        partition_by="reason",
    )
    return read_parquet(spark, quarantine_path, {**CALL_LOG, "reason": "string"})


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each stage of the batch job."""
    logs = Logs(spark, data_dir)
    profile, sessions = run_concurrently(
        spark, lambda: profile_log(logs.call_log), lambda: logs.sessions
    )
    weighted_calls = compute_call_weights(logs.calls, sessions, logs.known, profile)
    return stage_counts(profile, logs.activity, sessions, logs.known, weighted_calls)


def unassigned_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise why calls are unassigned in six counts, excluding and including null stations."""
    logs = Logs(spark, data_dir)
    return unassigned.assignment_counts(
        logs.weighed(keep_null_stations=True), logs.sessions
    )


def unassigned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answered calls with no matching agent, including those with a null station."""
    weighted_calls = Logs(spark, data_dir).weighed(keep_null_stations=True)
    return unassigned.list_unassigned(unassigned.expand_unassigned_rows(weighted_calls))


def calls_outside_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unassigned calls at stations that are staffed at other times."""
    return _find_calls_outside_sessions(Logs(spark, data_dir))


def unassigned_nearest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each call outside all sessions, find the nearest previous or next session at its station."""
    logs = Logs(spark, data_dir)
    return unassigned.with_nearest_session(
        _find_calls_outside_sessions(logs), logs.sessions
    )


def _find_calls_outside_sessions(logs: Logs) -> DataFrame:
    unmatched = unassigned.expand_unassigned_rows(logs.weighed())
    return unassigned.list_outside_sessions(materialize(unmatched), logs.sessions)

"""Queries for sessionisation, activity log repair and staffing coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringdesk.analytics import staffing
from ringdesk.jobs.session_table import SESSIONS, publish_sessions
from ringdesk.plans.logs import Logs, open_store
from ringdesk.processing import sessions
from ringdesk.sources.csv_lines import with_parsed_time


def sessions_built(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store one interval per agent session at a station, quarantining unparseable rows."""
    store = open_store(spark, store_dir)
    publish_sessions(store, Logs(spark, data_dir).activity)
    return store.read(SESSIONS)


def activity_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the activity log's timestamps. Unparseable values become null."""
    return with_parsed_time(Logs(spark, data_dir).activity)


def activity_next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable activity row with the next action for the same agent and station."""
    return sessions.with_next_action(Logs(spark, data_dir).activity)


def sessions_synthetic_logouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the logouts that are missing from the activity log."""
    return sessions.generate_synthetic_logouts(Logs(spark, data_dir).activity)


def activity_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity log with a flagged synthetic logout wherever one is missing."""
    return sessions.repair_activity(Logs(spark, data_dir).activity)


def sessions_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins that produce no session because its duration would not be positive."""
    return sessions.find_invalid_sessions(Logs(spark, data_dir).activity)


def activity_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity log, excluding rows at the timestamps of invalid sessions."""
    return sessions.get_valid_actions(Logs(spark, data_dir).activity)


def station_session_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that overlap at a station and therefore match the same calls."""
    return staffing.find_session_overlaps(Logs(spark, data_dir).sessions)


def station_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no agent logged in at a station, and the calls picked up in them."""
    logs = Logs(spark, data_dir)
    return staffing.find_coverage_gaps(logs.sessions, logs.calls)


def agent_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each agent's sessions into shifts, with time on duty and breaks."""
    return staffing.merge_sessions_into_shifts(Logs(spark, data_dir).sessions)


def staffing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions and distinct agents on shift over time."""
    return staffing.compute_staffing_levels(Logs(spark, data_dir).sessions)


def calls_single_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each cleaned call to at most one agent."""
    logs = Logs(spark, data_dir)
    return staffing.attribute_calls_to_latest_login(logs.calls, logs.sessions)


def calls_distinct_agents_on_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct agents on shift at each pickup, overall and in the call's centre."""
    logs = Logs(spark, data_dir)
    return staffing.count_agents_on_shift(logs.calls, logs.sessions, logs.directory)


def session_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's call count, handle time and longest idle period."""
    logs = Logs(spark, data_dir)
    return staffing.compute_session_workload(logs.sessions, logs.calls)

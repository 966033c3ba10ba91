"""Incremental jobs. Each does an initial load from the logs on its first run, then applies all updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringdesk.functions.clock import to_local_date
from ringdesk.jobs import corrections, processed_table, restatement, score_history
from ringdesk.jobs.processed_table import PROCESSED
from ringdesk.jobs.session_table import SESSIONS, merge_activity, publish_sessions
from ringdesk.plans.logs import Logs, open_store
from ringdesk.processing.sessions import compare_sessions
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import PICKUP_TIME_COL

# Number of batches to split the update backlog into, and number of dates per commit.
UPDATE_BATCHES = 3
DAYS_PER_STEP = 31


def calls_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the updates in batches and return the current record for each call."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store.version:
        corrections.load_current_calls(store, logs.call_log)
    for batch in _load_update_batches(logs):
        corrections.merge_updates(store, batch)
    return corrections.current_calls(store)


def call_version_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the updates in batches and return the full version history of each call."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store.version:
        corrections.load_history(store, logs.call_log)
    for batch in _load_update_batches(logs):
        corrections.extend_history(store, batch)
    return corrections.version_history(store)


def traffic_incremental_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return hourly totals per station, incrementally refreshed with each batch of updates."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store.version:
        corrections.load_traffic(store, logs.call_log)
    for batch in _load_update_batches(logs):
        corrections.adjust_traffic(store, batch)
    return corrections.station_hours(store)


def sessions_late_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the sessions, merge late-arriving activity, and compare the table before and after."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store.version:
        merge_activity(store, logs.activity)
    previous_sessions = store.read(SESSIONS)
    merge_activity(store, logs.table("late_activity"))
    return compare_sessions(previous_sessions, store.read(SESSIONS))


def enriched_late_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reprocess the dates affected by late-arriving activity and return the processed table."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store.version:
        merge_activity(store, logs.activity)
    processed_table.backfill(store, logs.calls, days_per_step=DAYS_PER_STEP)
    late_activity = logs.table("late_activity")
    processed_table.refresh(
        store, logs.calls, late_activity, days_per_step=DAYS_PER_STEP
    )
    return store.read(PROCESSED)


def enriched_backfill_resume(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill half of the dates, stop, resume over the full range, and return control totals."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store.version:
        publish_sessions(store, logs.activity)
    processed_table.backfill(
        store, logs.calls, last=_median_day(logs), days_per_step=DAYS_PER_STEP
    )
    reopened_store = store.reopen()
    processed_table.backfill(reopened_store, logs.calls, days_per_step=DAYS_PER_STEP)
    return processed_table.compute_control_totals(reopened_store)


def report_restatement_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish workload and agent metrics, restate them with late-arriving data, and return the diff."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    if not restatement.is_published(store):
        restatement.publish(store, logs.call_log, logs.activity, DAYS_PER_STEP)
    late_tables = logs.table("call_updates"), logs.table("late_activity")
    restatement.restate(store, logs.call_log, *late_tables, DAYS_PER_STEP)
    return restatement.diff_restated_metrics(store)


def agent_scores_to_date(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each agent's cumulative totals and score by day in two incremental runs."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    attributed_calls, median_day = run_concurrently(
        spark, logs.credited, lambda: _median_day(logs)
    )
    in_first_half = to_local_date(PICKUP_TIME_COL) <= median_day
    score_history.extend_score_history(store, attributed_calls.filter(in_first_half))
    score_history.extend_score_history(store, attributed_calls.filter(~in_first_half))
    return score_history.read_cumulative_scores(store)


def _load_update_batches(logs: Logs) -> list[DataFrame]:
    return corrections.split_into_delivery_batches(
        logs.table("call_updates"), UPDATE_BATCHES
    )


def _median_day(logs: Logs) -> date:
    days = [day for day in PROCESSED.days_of(logs.calls) if day]
    return days[len(days) // 2] if days else date.max

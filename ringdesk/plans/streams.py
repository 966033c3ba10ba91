"""Entry points that run each streaming job until all available input files are processed.

If `store_dir` is set, a job persists its tables and checkpoint there. Later runs resume from the
checkpoint and read only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ringdesk.jobs import corrections
from ringdesk.jobs.processed_table import PROCESSED
from ringdesk.jobs.session_table import SESSIONS, publish_sessions
from ringdesk.plans.logs import Logs, open_store
from ringdesk.sources.store import TableStore
from ringdesk.streaming import activity, calls, enriched
from ringdesk.streaming.runner import StreamJob


def stream_call_intake(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest and clean calls, deduplicating redelivered records."""
    job = calls.build_call_ingestion_job(Logs(spark, data_dir).feed("call_log"))
    return job.catch_up(open_store(spark, store_dir)).read(calls.CLEAN_CALLS_TABLE)


def stream_slow_answer_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find one-hour sliding windows in which a centre answered over 20% of its calls slowly."""
    logs = Logs(spark, data_dir)
    job = calls.slow_answer_alerts(logs.feed("call_log"), logs.directory)
    return job.catch_up(open_store(spark, store_dir)).read(calls.ALERTS_TABLE)


def stream_busy_spells(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find periods in which a station handled back-to-back calls."""
    job = calls.busy_spells(Logs(spark, data_dir).feed("call_log"))
    return job.catch_up(open_store(spark, store_dir)).read(calls.BUSY_PERIODS_TABLE)


def stream_call_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Initialise the current-call table from the log, then apply the stream of updates."""
    logs = Logs(spark, data_dir)
    store = open_store(spark, store_dir)
    if not store.version:
        corrections.load_current_calls(store, logs.call_log)
    job = calls.build_call_corrections_job(logs.feed("call_updates"))
    return corrections.current_calls(job.catch_up(store))


def stream_enrich_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Enrich incoming calls with the stored sessions and return the processed table."""
    store = _run_with_sessions(
        Logs(spark, data_dir), enriched.enriched_calls, store_dir
    )
    return store.read(PROCESSED)


def stream_hourly_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update hourly Erlangs per agent as calls arrive."""
    store = _run_with_sessions(Logs(spark, data_dir), enriched.hourly_load, store_dir)
    return enriched.get_current_load(store)


def stream_agent_scoreboard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each agent's totals, scores and composite rank as calls arrive."""
    store = _run_with_sessions(
        Logs(spark, data_dir), enriched.agent_scoreboard, store_dir
    )
    return store.read(enriched.SCOREBOARD_TABLE)


def stream_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain the session table, closing, splitting or retracting sessions as activity arrives."""
    job = activity.build_sessions_job(Logs(spark, data_dir).feed("agent_activity"))
    return job.catch_up(open_store(spark, store_dir)).read(SESSIONS)


def stream_station_presence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track the agents logged in at each station and which stations are unstaffed."""
    job = activity.station_presence(Logs(spark, data_dir).feed("agent_activity"))
    return activity.PRESENCE_TABLE.read(job.catch_up(open_store(spark, store_dir)))


def stream_call_session_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match calls to sessions, reading both calls and activity as streams."""
    logs = Logs(spark, data_dir)
    job = activity.build_call_matches_job(
        logs.feed("call_log"), logs.feed("agent_activity")
    )
    return job.catch_up(open_store(spark, store_dir)).read(activity.MATCHES_TABLE)


def _run_with_sessions(
    logs: Logs,
    job_factory: Callable[[DataFrame, str], StreamJob],
    store_dir: str | None,
) -> TableStore:
    """Run a job on the call stream, publishing sessions from the activity log on the first run."""
    store = open_store(logs.spark, store_dir)
    if not store.version:
        publish_sessions(store, logs.activity)
    return job_factory(logs.feed("call_log"), store.folder).catch_up(store)

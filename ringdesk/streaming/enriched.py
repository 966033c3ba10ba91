"""Streaming jobs that join the call feed to a stored session table.

`sessions_folder` is a table store maintained by `ringdesk.jobs.session_table`. Each batch reads the
store's latest commit, pruned to the days on which the batch has pickups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringdesk.analytics.agents import aggregate_agent_totals, add_agent_scores
from ringdesk.analytics.traffic import (
    LOAD_TOTALS,
    aggregate_hourly_totals,
    add_load_metrics,
)
from ringdesk.functions.clock import DEFAULT_EPOCH_RULE, HOUR, EpochRule
from ringdesk.functions.scores import DEFAULT_WEIGHTS, Weights
from ringdesk.jobs.merging import upsert_totals
from ringdesk.jobs.processed_table import PROCESSED, enrich_from_store
from ringdesk.jobs.score_history import TOTALS
from ringdesk.jobs.session_table import read_sessions_for_days
from ringdesk.operators.ranking import with_ranks
from ringdesk.processing.cleaning import clean_calls
from ringdesk.processing.enrichment import attribute_calls_to_agents
from ringdesk.sources.store import Table, TableStore
from ringdesk.streaming.runner import StreamJob

HOURLY_TOTALS_TABLE = Table(
    "hourly_totals",
    {"hour_start": "timestamp_ntz", **dict.fromkeys(LOAD_TOTALS, "bigint")},
    ["hour_start"],
    filed_by="hour_start",
)
SCOREBOARD_TABLE = Table(
    "scoreboard",
    {
        "agent_id": "string",
        **dict.fromkeys(("total_calls", "total_handle_time"), "bigint"),
        **dict.fromkeys(
            ("avg_wait_time", "absolute_productivity", "composite_score"), "double"
        ),
        "rank_composite": "int",
    },
)


def enriched_calls(
    call_feed: DataFrame, sessions_folder: str, rule: EpochRule = DEFAULT_EPOCH_RULE
) -> StreamJob:
    """Build a job that appends calls, enriched with agent and staffing, to the processed table."""

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        store.append(PROCESSED, _enrich_batch(batch, sessions_folder, rule))

    return StreamJob(call_feed, process_batch)


def hourly_load(
    call_feed: DataFrame, sessions_folder: str, rule: EpochRule = DEFAULT_EPOCH_RULE
) -> StreamJob:
    """Build a job that maintains `HOURLY_TOTALS_TABLE`.

    `get_current_load` derives Erlangs per agent from these totals.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        totals = aggregate_hourly_totals(_enrich_batch(batch, sessions_folder, rule))
        upsert_totals(store, HOURLY_TOTALS_TABLE, totals.dropna(subset="hour_start"))

    return StreamJob(call_feed, process_batch)


def get_current_load(store: TableStore) -> DataFrame:
    """Return load metrics for every hour so far, including the current partial hour."""
    return add_load_metrics(store.read(HOURLY_TOTALS_TABLE), HOUR).select(
        "hour_start", "call_count", "avg_handle_time", "avg_agents", "erlangs"
    )


def agent_scoreboard(
    call_feed: DataFrame,
    sessions_folder: str,
    weights: Weights = DEFAULT_WEIGHTS,
    rule: EpochRule = DEFAULT_EPOCH_RULE,
) -> StreamJob:
    """Build a job that updates agent totals and re-ranks all agents in `SCOREBOARD_TABLE`."""

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        calls = clean_calls(batch, rule)
        sessions = read_sessions_for_days(
            _open(batch, sessions_folder), PROCESSED.days_of(calls)
        )
        upsert_totals(
            store,
            TOTALS,
            aggregate_agent_totals(attribute_calls_to_agents(calls, sessions)),
        )
        agent_scores = add_agent_scores(store.read(TOTALS), weights)
        store.replace(
            SCOREBOARD_TABLE, with_ranks(agent_scores, rank_composite="composite_score")
        )

    return StreamJob(call_feed, process_batch)


def _enrich_batch(batch: DataFrame, sessions_folder: str, rule: EpochRule) -> DataFrame:
    return enrich_from_store(_open(batch, sessions_folder), clean_calls(batch, rule))


def _open(batch: DataFrame, sessions_folder: str) -> TableStore:
    store = TableStore(batch.sparkSession, sessions_folder)
    if not store.version:
        raise FileNotFoundError(f"no sessions are stored under {sessions_folder}")
    return store

"""Streaming jobs on the activity feed: sessions, station presence and call-to-session matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import DEFAULT_EPOCH_RULE, EpochRule, to_seconds
from ringdesk.functions.columns import alias_columns
from ringdesk.jobs.merging import append_new_rows
from ringdesk.jobs.revised_table import MergeOnReadTable
from ringdesk.jobs.session_table import (
    KNOWN_STATIONS,
    UNREADABLE_ACTIVITY,
    find_affected_days,
    read_sessions_for_days,
    update_sessions,
)
from ringdesk.operators.joins import lookup
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.cleaning import clean_calls
from ringdesk.processing.enrichment import match_sessions
from ringdesk.processing.sessions import (
    AGENT_STATION_KEY,
    get_parseable_actions,
    get_unparseable_rows,
)
from ringdesk.processing.stations import get_known_stations
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import AGENT_ACTIVITY, PICKUP_TIME_COL, STATION_COL
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Table, TableStore
from ringdesk.streaming.runner import StreamJob

PRESENCE_SCHEMA = {
    "station_id": "string",
    "agents_present": "bigint",
    "current_agent_id": "string",
    **dict.fromkeys(("present_since", "last_action_time"), "timestamp_ntz"),
}
PRESENCE_TABLE = MergeOnReadTable(
    Table("station_presence", PRESENCE_SCHEMA), "station_id"
)
SESSION_ACTIONS = ("login", "logout")
LAST_ACTIONS_TABLE = MergeOnReadTable(
    Table(
        "last_moves",
        {
            **dict.fromkeys(AGENT_STATION_KEY, "string"),
            **dict.fromkeys(SESSION_ACTIONS, "timestamp_ntz"),
        },
    ),
    "station_id",
)
PICKUPS_TABLE = Table(
    "pickups",
    {"call_id": "string", STATION_COL: "string", PICKUP_TIME_COL: "timestamp_ntz"},
    filed_by=PICKUP_TIME_COL,
)
MATCHES_TABLE = Table(
    "matches",
    {**PICKUPS_TABLE.schema, "agent_id": "string", "login_time": "timestamp_ntz"},
    filed_by=PICKUP_TIME_COL,
)


def build_sessions_job(activity_feed: DataFrame) -> StreamJob:
    """Build a job that updates sessions and known stations, and quarantines unparseable rows."""

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda: update_sessions(store, batch),
            lambda: append_new_rows(store, KNOWN_STATIONS, get_known_stations(batch)),
            lambda: store.append(UNREADABLE_ACTIVITY, get_unparseable_rows(batch)),
        )

    return StreamJob(activity_feed, process_batch)


def station_presence(activity_feed: DataFrame) -> StreamJob:
    """Build a job that tracks the agents logged in at each station in `PRESENCE_TABLE`.

    State holds only the latest login and logout per agent and station, regardless of log size.
    Each batch contains the updated agent-station pairs, and only their stations are recomputed.
    """
    action_type = F.col("action_type")
    action_time = F.col("action_time")
    last_actions = (
        get_parseable_actions(activity_feed)
        .filter(action_type.isin(*SESSION_ACTIONS))
        .dropna(subset=AGENT_STATION_KEY)
        .groupBy(*AGENT_STATION_KEY)
        .agg(
            *(
                F.max(F.when(action_type == name, action_time)).alias(name)
                for name in SESSION_ACTIONS
            )
        )
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        is_present = F.isnull("logout") | (F.col("login") > F.col("logout"))
        latest_session = F.min(
            F.when(is_present, F.struct(-to_seconds("login"), "agent_id", "login"))
        )
        merged_actions = materialize(
            union_by_name(LAST_ACTIONS_TABLE.find(store, batch), batch)
            .groupBy(*AGENT_STATION_KEY)
            .agg(*(F.max(name).alias(name) for name in SESSION_ACTIONS))
        )
        station_presence = merged_actions.groupBy("station_id").agg(
            *alias_columns(
                agents_present=F.count_if(is_present),
                current_agent_id=latest_session.agent_id,
            ),
            latest_session.login.alias("present_since"),
            F.max(F.greatest("login", "logout")).alias("last_action_time"),
        )
        run_concurrently(
            store.spark,
            lambda: LAST_ACTIONS_TABLE.revise(store, merged_actions),
            lambda: PRESENCE_TABLE.revise(store, station_presence),
        )

    return StreamJob(last_actions, process_batch, "update")


def build_call_matches_job(
    call_feed: DataFrame, activity_feed: DataFrame, rule: EpochRule = DEFAULT_EPOCH_RULE
) -> StreamJob:
    """Build a job that matches calls to their sessions in `MATCHES_TABLE`, in any arrival order.

    A stream-stream join cannot retract a match, so the feeds are unioned into one stream. When a
    batch changes a station's sessions, its stored calls on the affected days are rematched.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        session_changes = update_sessions(
            store, batch.filter("NOT is_call").select(*AGENT_ACTIVITY)
        )
        new_calls = clean_calls(batch.filter("is_call"), rule).select(
            *PICKUPS_TABLE.schema
        )
        affected_days = find_affected_days(session_changes, store.days(PICKUPS_TABLE))
        calls, retained_matches = new_calls, store.read(MATCHES_TABLE, affected_days)
        if affected_days:
            changed_stations = materialize(
                get_known_stations(session_changes, "station_id")
            )
            calls_to_rematch = lookup(
                store.read(PICKUPS_TABLE, affected_days),
                changed_stations,
                [STATION_COL],
                "left_semi",
            )
            calls = materialize(union_by_name(new_calls, calls_to_rematch))
            retained_matches = lookup(
                retained_matches, changed_stations, [STATION_COL], "left_anti"
            )
        sessions = read_sessions_for_days(store, PICKUPS_TABLE.days_of(calls))
        run_concurrently(
            store.spark,
            lambda: store.replace(
                MATCHES_TABLE,
                union_by_name(retained_matches, match_sessions(calls, sessions)),
                affected_days,
            ),
            lambda: store.append(PICKUPS_TABLE, new_calls),
        )

    combined_feed = union_by_name(
        call_feed.withColumn("is_call", F.lit(True)),
        activity_feed.withColumn("is_call", F.lit(False)),
    )
    return StreamJob(combined_feed, process_batch)

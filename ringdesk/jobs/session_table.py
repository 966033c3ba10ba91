"""Maintain the session table incrementally as activity rows arrive, possibly out of order."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    add_seconds,
    to_local_date,
    min_timestamp,
    time_literal,
)
from ringdesk.functions.columns import alias_columns
from ringdesk.jobs.merging import (
    append_new_rows,
    apply_changes,
    interval_partition_date,
    read_candidate_intervals,
)
from ringdesk.operators.rows import difference
from ringdesk.processing.sessions import (
    BLANK,
    AGENT_STATION_KEY,
    SESSION_KEY,
    build_sessions,
    classify_actions,
    compare_sessions,
    build_valid_sessions,
    link_actions,
    get_unparseable_rows,
)
from ringdesk.processing.stations import get_known_stations
from ringdesk.session import run_concurrently
from ringdesk.sources import schemas
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import DAYS_PER_TASK, Day, Table, TableStore


def _session_partition_time() -> Column:
    return F.when(F.datediff("logout_time", "login_time") <= 1, F.col("login_time"))


# Sessions that end by the next day are partitioned by login date; the rest go to the null
# partition. Reading one day's sessions therefore scans at most three partitions.
SESSIONS = Table(
    "sessions", schemas.SESSIONS, SESSION_KEY, filed_by=_session_partition_time
)

# Distinct actions per agent and station, each linked to the next. A leading sentinel action makes
# the links cover the whole timeline, so a new row changes only the link that contains it.
LINK_COLUMNS = ("action_time", "next_time")
ACTIONS = Table(
    "linked_actions",
    {
        **dict.fromkeys(AGENT_STATION_KEY, "string"),
        "action_time": "timestamp_ntz",
        "kind": "int",
        "next_time": "timestamp_ntz",
        "next_kind": "int",
    },
    [*AGENT_STATION_KEY, "action_time", "kind"],
    filed_by=lambda: interval_partition_date(*LINK_COLUMNS),
)

KNOWN_STATIONS = Table("known_stations", {schemas.STATION_COL: "string"})
UNREADABLE_ACTIVITY = Table("unreadable_activity", schemas.AGENT_ACTIVITY)

# Up to this many rows, shuffling the initial load by day is cheaper than writing extra small files.
SMALL_LOG_ROWS = 500_000


def publish_sessions(store: TableStore, activity: DataFrame) -> None:
    """Write the sessions for a complete log. Use `merge_activity` for incremental loads."""
    if store.days(ACTIONS):
        raise ValueError(
            "this store is kept by merging activity and cannot be published over"
        )
    run_concurrently(
        store.spark,
        lambda: store.replace(SESSIONS, build_sessions(activity)),
        lambda: store.replace(KNOWN_STATIONS, get_known_stations(activity)),
        lambda: store.replace(UNREADABLE_ACTIVITY, get_unparseable_rows(activity)),
    )
    store.commit()


def merge_activity(store: TableStore, activity: DataFrame) -> None:
    """Idempotently merge an initial or incremental batch of activity into the stored sessions."""
    apply_activity(store, activity)
    store.commit()


def apply_activity(
    store: TableStore, activity: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge activity without committing, and return the session changes and new stations."""
    changes, new_stations, _ = run_concurrently(
        store.spark,
        lambda: update_sessions(store, activity),
        lambda: append_new_rows(store, KNOWN_STATIONS, get_known_stations(activity)),
        lambda: append_new_rows(
            store, UNREADABLE_ACTIVITY, get_unparseable_rows(activity)
        ),
    )
    return changes, new_stations


def update_sessions(store: TableStore, activity: DataFrame) -> DataFrame:
    """Apply activity to `SESSIONS` without committing, and return the removed and `added` rows.

    Only the links around the new rows are recomputed. The gaps between those links are the same
    before and after the update, so they do not affect the diff.
    """
    incoming_actions = classify_actions(activity).dropna(subset="action_time")
    if not store.days(ACTIONS):
        return _initialize_sessions(store, classify_actions(activity))

    query_ranges = incoming_actions.withColumns(
        {"since": F.col("action_time"), "until": F.col("action_time")}
    )
    existing_links = materialize(
        read_candidate_intervals(
            store, ACTIONS, AGENT_STATION_KEY, LINK_COLUMNS, query_ranges
        )
    )
    existing_actions = (
        existing_links.select(*incoming_actions.columns)
        .union(existing_links.select(*AGENT_STATION_KEY, "next_time", "next_kind"))
        .union(_build_sentinel_actions(incoming_actions))
    )
    link_changes = materialize(
        difference(
            link_actions(existing_actions),
            link_actions(existing_actions.union(incoming_actions)),
        )
    )
    old_sessions, new_sessions = (
        build_valid_sessions(link_changes.filter(predicate))
        for predicate in ("NOT added", "added")
    )
    session_changes = materialize(
        difference(old_sessions.drop("observed"), new_sessions.drop("observed"))
    )
    run_concurrently(
        store.spark,
        lambda: apply_changes(store, ACTIONS, link_changes),
        lambda: apply_changes(store, SESSIONS, session_changes),
    )
    return session_changes


def read_sessions_for_days(store: TableStore, days: Iterable[Day]) -> DataFrame:
    """Return a superset of the stored sessions that overlap any of `days`."""
    required_ordinals = {
        day.toordinal() - lookback for day in days if day for lookback in (0, 1)
    }
    stored_days = store.days(SESSIONS)
    return store.read(
        SESSIONS,
        [day for day in stored_days if not day or day.toordinal() in required_ordinals],
    )


def get_changed_date_ranges(changes: DataFrame) -> DataFrame:
    """Return the station and affected date range of each session changed by `update_sessions`."""
    bounded_changes = changes.withColumn(
        "logout_time", F.coalesce("logout_time", time_literal(datetime.max))
    )
    old_end = F.col("old_logout_time")
    new_end = F.col("new_logout_time")
    is_updated = F.col("change_kind") == "updated"
    range_start = F.when(is_updated, F.least(old_end, new_end)).otherwise(
        F.col("login_time")
    )
    range_end = add_seconds(F.greatest(old_end, new_end), -1)
    return compare_sessions(
        bounded_changes.filter("NOT added"), bounded_changes.filter("added")
    ).select(
        "station_id",
        *alias_columns(
            first_date=to_local_date(range_start), last_date=to_local_date(range_end)
        ),
    )


def find_affected_days(changes: DataFrame, days: Iterable[Day]) -> list[Day]:
    """Return the `days` on which the changes from `update_sessions` alter who is logged in."""
    days = [day for day in days if day]
    if not days:
        return []
    date_ranges = (
        get_changed_date_ranges(changes)
        .groupBy("first_date")
        .agg(F.max("last_date"))
        .collect()
    )
    return [
        day for day in days if any(first <= day <= last for first, last in date_ranges)
    ]


def _initialize_sessions(store: TableStore, actions: DataFrame) -> DataFrame:
    if store.days(SESSIONS):
        raise ValueError(
            "these sessions were published as complete and cannot be extended"
        )
    row_count, day_count = actions.agg(
        F.count("*"), F.count_distinct(to_local_date("action_time"))
    ).first()
    rebalance = row_count <= SMALL_LOG_ROWS or day_count > DAYS_PER_TASK
    store.append(
        ACTIONS,
        link_actions(actions.union(_build_sentinel_actions(actions))),
        rebalance=rebalance,
    )
    store.append(
        SESSIONS, build_valid_sessions(store.read(ACTIONS)), rebalance=rebalance
    )
    return store.read(SESSIONS).withColumn("added", F.lit(True))


def _build_sentinel_actions(actions: DataFrame) -> DataFrame:
    return actions.select(
        *AGENT_STATION_KEY,
        *alias_columns(action_time=min_timestamp(), kind=F.lit(BLANK)),
    ).distinct()

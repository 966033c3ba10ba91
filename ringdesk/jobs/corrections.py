"""Incrementally update tables with call completions, corrections and late-arriving calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DEFAULT_EPOCH_RULE,
    EpochRule,
    hour_start,
    to_seconds,
)
from ringdesk.functions.columns import alias_columns, zero_if_null
from ringdesk.jobs.merging import upsert_totals
from ringdesk.jobs.revised_table import MergeOnReadTable
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.cleaning import clean_calls, raw_ring_time
from ringdesk.processing.revisions import (
    RECORD_SCHEMA,
    deduplicate_call_log,
    build_version_history,
    compute_changeset,
)
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import (
    CALL_LOG,
    DURATION_COL,
    PICKUP_TIME_COL,
    STATION_COL,
)
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Table, TableStore

# Updates affect recent calls, so partitioning by ring date limits a batch to a few partitions.
CURRENT_CALLS = MergeOnReadTable(
    Table("current_calls", RECORD_SCHEMA, filed_by=raw_ring_time), "call_id"
)
# Updates always supersede log rows, so jobs that don't need the old values skip looking them up.
UPSERTED_CALLS = MergeOnReadTable(
    CURRENT_CALLS.base, "call_id", findable="update_id IS NOT NULL"
)
CALLS_WITHOUT_ID = Table("calls_without_id", CALL_LOG)
VERSION_SCHEMA = {**RECORD_SCHEMA, "version_no": "int", "valid_to": "timestamp_ntz"}
CALL_RECORDS = MergeOnReadTable(
    Table("call_records", VERSION_SCHEMA, filed_by=raw_ring_time), "call_id"
)
STATION_HOURS = Table(
    "station_hours",
    {
        "station_id": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(("row_count", "handle_seconds", "handled_rows"), "bigint"),
    },
    ["station_id", "hour_start"],
    filed_by="hour_start",
)


def split_into_delivery_batches(updates: DataFrame, count: int) -> list[DataFrame]:
    """Split a backlog of updates into `count` batches covering equal `received_at` intervals."""
    received_seconds = to_seconds("received_at")
    min_seconds, max_seconds = updates.agg(
        F.min(received_seconds), F.max(received_seconds)
    ).first()
    if min_seconds is None:
        return []
    batch_index = F.floor(
        (received_seconds - min_seconds) * count / (max_seconds - min_seconds + 1)
    )
    return [updates.filter(batch_index == index) for index in range(count)]


def load_current_calls(store: TableStore, call_log: DataFrame) -> None:
    """Initialize `UPSERTED_CALLS` from the log; rows without an id go to `CALLS_WITHOUT_ID`."""
    _initialize_current_calls(store, UPSERTED_CALLS, call_log)
    store.commit()


def merge_updates(store: TableStore, updates: DataFrame) -> None:
    """Upsert a batch and commit. Stale or previously merged updates are ignored."""
    upsert_calls(store, updates)
    store.commit()


def upsert_calls(store: TableStore, updates: DataFrame) -> None:
    """Upsert a batch like `merge_updates`, but without committing."""
    changes = compute_changeset(UPSERTED_CALLS.find(store, updates), updates)
    UPSERTED_CALLS.revise(store, changes.filter("added"))


def current_calls(store: TableStore) -> DataFrame:
    """Return the latest raw record per call with its `update_id`, which is null if never updated."""
    return CURRENT_CALLS.read(store).drop("received_at")


def load_history(store: TableStore, call_log: DataFrame) -> None:
    """Initialize the history with version 1 of each logged call."""
    initial_version_cols = {"version_no": F.lit(1), "valid_to": F.lit(None)}
    CALL_RECORDS.fill(
        store, deduplicate_call_log(call_log).withColumns(initial_version_cols)
    )
    store.commit()


def extend_history(store: TableStore, updates: DataFrame) -> None:
    """Rebuild the version history of the calls in a batch, which may be out of order or replayed."""
    existing_versions = CALL_RECORDS.find(store, updates)
    CALL_RECORDS.revise(
        store, build_version_history(union_by_name(existing_versions, updates))
    )
    store.commit()


def version_history(store: TableStore) -> DataFrame:
    """Return every version of each call record with its validity interval (SCD Type 2)."""
    return (
        CALL_RECORDS.read(store)
        .dropna(subset="version_no")
        .select(
            *CALL_LOG,
            "version_no",
            F.col("received_at").alias("valid_from"),
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def load_traffic(
    store: TableStore, call_log: DataFrame, rule: EpochRule = DEFAULT_EPOCH_RULE
) -> None:
    """Initialize `CURRENT_CALLS` from the log and aggregate it into `STATION_HOURS`."""
    _initialize_current_calls(store, CURRENT_CALLS, call_log)
    records = CURRENT_CALLS.read(store).withColumn("added", F.lit(True))
    store.replace(STATION_HOURS, _compute_hourly_deltas(records, rule))
    store.commit()


def adjust_traffic(
    store: TableStore, updates: DataFrame, rule: EpochRule = DEFAULT_EPOCH_RULE
) -> None:
    """Upsert a batch, subtracting superseded records from the totals and adding the new ones."""
    changes = materialize(
        compute_changeset(CURRENT_CALLS.find(store, updates), updates)
    )
    run_concurrently(
        store.spark,
        lambda: CURRENT_CALLS.revise(store, changes.filter("added")),
        lambda: upsert_totals(
            store, STATION_HOURS, _compute_hourly_deltas(changes, rule)
        ),
    )
    store.commit()


def station_hours(store: TableStore) -> DataFrame:
    """Return call counts and handle times per station and pickup hour for the current records."""
    return store.read(STATION_HOURS).select(
        *STATION_HOURS.key,
        F.col("row_count").alias("call_count"),
        F.when(F.col("handled_rows") > 0, F.col("handle_seconds")).alias(
            "handle_seconds"
        ),
        F.try_divide("handle_seconds", "handled_rows").alias("avg_handle_time"),
    )


def _initialize_current_calls(
    store: TableStore, table: MergeOnReadTable, call_log: DataFrame
) -> None:
    run_concurrently(
        store.spark,
        lambda: table.fill(store, deduplicate_call_log(call_log)),
        lambda: store.replace(CALLS_WITHOUT_ID, call_log.filter(F.isnull("call_id"))),
    )


def _compute_hourly_deltas(changes: DataFrame, rule: EpochRule) -> DataFrame:
    sign = F.when(F.col("added"), 1).otherwise(-1)
    duration = F.col(DURATION_COL)
    return (
        clean_calls(changes, rule)
        .dropna(subset=PICKUP_TIME_COL)
        .groupBy(
            *alias_columns(
                station_id=F.col(STATION_COL), hour_start=hour_start(PICKUP_TIME_COL)
            )
        )
        .agg(
            *alias_columns(
                row_count=F.sum(sign),
                handle_seconds=F.sum(sign * zero_if_null(duration)),
            ),
            F.sum(sign * duration.isNotNull().cast("int")).alias("handled_rows"),
        )
    )

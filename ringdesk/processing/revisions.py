"""Deduplication, upserts and version history for calls that are logged or updated more than once.

A record is a raw call row plus `received_at` and `update_id`, both null for rows from the call log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns
from ringdesk.operators.joins import fits_broadcast, lookup
from ringdesk.operators.rows import union_by_name
from ringdesk.operators.running import RunningAggregate, with_running_aggregates
from ringdesk.sources.schemas import (
    CALL_LOG,
    CALL_END_COL,
    PICKUP_EPOCH_COL,
    RING_EPOCH_COL,
    STATION_COL,
    Schema,
)
from ringdesk.sources.scratch import materialize, materialize_table

RECORD_SCHEMA: Schema = {
    **CALL_LOG,
    "update_id": "bigint",
    "received_at": "timestamp_ntz",
}

# The latest delivery takes precedence. Ties between call log rows are broken by the greatest
# content values, compared in this column order.
DELIVERY_COLUMNS = ("received_at", "update_id")
CONTENT_COLUMNS = (
    PICKUP_EPOCH_COL,
    RING_EPOCH_COL,
    CALL_END_COL,
    STATION_COL,
    "latitude",
    "longitude",
)

# If any call has more records than this, records are sorted in slices of at most this size.
UPDATES_PER_SLICE = 65_536


def deduplicate_call_log(call_log: DataFrame) -> DataFrame:
    """Return one record for each non-null call ID in the call log."""
    return (
        call_log.dropna(subset="call_id")
        .groupBy("call_id")
        .agg(F.max(F.struct(*CONTENT_COLUMNS)).alias("record"))
        .select(
            "call_id",
            "record.*",
            *(F.lit(None).cast(RECORD_SCHEMA[c]).alias(c) for c in DELIVERY_COLUMNS),
        )
        .select(*RECORD_SCHEMA)
    )


def upsert_call_updates(call_log: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each call into the call log, replacing all rows with its ID.

    If the join requires shuffling the log, its output is materialized so the result is cheap to reuse.
    """
    latest_record = F.max(F.struct(*DELIVERY_COLUMNS, *CONTENT_COLUMNS)).alias("record")
    latest_updates = materialize(
        updates.groupBy("call_id").agg(latest_record).select("call_id", "record.*")
    )
    updated_ids = materialize(latest_updates.select("call_id"))
    unchanged_calls = lookup(call_log, updated_ids, ["call_id"], "left_anti")
    if not fits_broadcast(updated_ids):
        unchanged_calls = materialize_table(unchanged_calls)
    return union_by_name(unchanged_calls, latest_updates).select(*CALL_LOG)


def compute_changeset(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that become current (`added` is true) and the records they supersede."""
    record = F.struct(*DELIVERY_COLUMNS, *CONTENT_COLUMNS)

    def build_change(record_col: str, added: bool) -> Column:
        return F.struct(*alias_columns(record=F.col(record_col), added=F.lit(added)))

    return (
        union_by_name(current.withColumn("is_current", F.lit(True)), updates)
        .groupBy("call_id")
        .agg(
            *alias_columns(
                old=F.max(F.when(F.col("is_current"), record)), new=F.max(record)
            )
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "call_id",
            F.inline(F.array(build_change("old", False), build_change("new", True))),
        )
        .filter(F.col("record").isNotNull())
        .select("call_id", "record.*", "added")
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Return each distinct record with its `version_no` and `valid_to` timestamp.

    Both are null when a record's content matches the previous record. Such records are retained
    because a late-arriving update may fall between the two.
    """
    partition_cols = ["call_id"]
    deduped = materialize(
        records.select(
            *RECORD_SCHEMA, F.struct(*DELIVERY_COLUMNS).alias("position")
        ).distinct()
    )
    slice_key = None
    if (
        not deduped.groupBy(*partition_cols)
        .count()
        .filter(F.col("count") > UPDATES_PER_SLICE)
        .isEmpty()
    ):
        slice_key = F.struct(
            "received_at", F.floor(F.col("update_id") / UPDATES_PER_SLICE)
        )
    content = F.struct(*CONTENT_COLUMNS)
    previous = RunningAggregate(
        F.max, F.struct("position", content.alias("content")), exclusive=True
    )
    flagged = with_running_aggregates(
        deduped, partition_cols, "position", slice_key, previous=previous
    ).select(
        *deduped.columns,
        (~content.eqNullSafe(F.col("previous.content"))).alias("is_new"),
    )
    is_new = F.col("is_new")
    versioned = with_running_aggregates(
        flagged,
        partition_cols,
        "position",
        slice_key,
        version_no=RunningAggregate(F.sum, is_new.cast("int")),
        valid_to=RunningAggregate(
            F.min, F.when(is_new, F.col("received_at")), exclusive=True, reverse=True
        ),
    )
    version_cols = (
        F.when(is_new, F.col(name)).alias(name) for name in ("version_no", "valid_to")
    )
    return versioned.select(*RECORD_SCHEMA, *version_cols)

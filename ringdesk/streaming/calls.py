"""Streaming jobs that use only the call feed: ingestion, alerts, busy periods and corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.analytics.traffic import build_call_intervals, merge_busy_intervals
from ringdesk.analytics.waiting import TARGET_WAIT_SECONDS
from ringdesk.functions.clock import (
    DEFAULT_EPOCH_RULE,
    HOUR,
    QUARTER,
    EpochRule,
    add_seconds,
    time_bucket,
    time_bucket_start,
    time_literal,
)
from ringdesk.functions.columns import alias_columns
from ringdesk.jobs.corrections import upsert_calls
from ringdesk.jobs.merging import (
    upsert_totals,
    append_new_rows,
    apply_changes,
    interval_partition_date,
    read_candidate_intervals,
)
from ringdesk.operators.rows import difference, union_by_name
from ringdesk.processing.cleaning import clean_calls, incomplete_reason, raw_ring_time
from ringdesk.processing.stations import with_centre
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import (
    CALL_LOG,
    CLEAN_CALLS,
    PICKUP_TIME_COL,
    RING_TIME_COL,
    WAIT_TIME_COL,
)
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Table, TableStore
from ringdesk.streaming.runner import StreamJob

CLEAN_CALLS_TABLE = Table("clean_calls", CLEAN_CALLS, filed_by=PICKUP_TIME_COL)
INCOMPLETE_CALLS_TABLE = Table(
    "incomplete_calls", {**CALL_LOG, "reason": "string"}, filed_by=raw_ring_time
)
QUARTER_HOUR_WAITS_TABLE = Table(
    "quarter_hour_waits",
    {
        "centre_id": "bigint",
        "quarter_start": "timestamp_ntz",
        **dict.fromkeys(("row_count", "slow_calls", "max_wait_time"), "bigint"),
    },
    ["centre_id", "quarter_start"],
    filed_by="quarter_start",
)
ALERTS_TABLE = Table(
    "slow_answer_alerts",
    {
        "centre_id": "bigint",
        "window_start": "timestamp_ntz",
        **dict.fromkeys(("calls", "slow_calls", "max_wait_time"), "bigint"),
    },
    ["centre_id", "window_start"],
    # Clamp the partition date: windows for a call at the start of year 1 can precede `datetime.min`.
    filed_by=lambda: F.greatest("window_start", time_literal(datetime.min)),
)
BUSY_PERIOD_COLS = ("spell_start", "spell_end")
BUSY_PERIODS_TABLE = Table(
    "busy_spells",
    {
        "station_id": "string",
        **dict.fromkeys(("spell_start", "spell_end"), "timestamp_ntz"),
        **dict.fromkeys(("calls", "talk_seconds"), "bigint"),
    },
    ["station_id", "spell_start"],
    filed_by=lambda: interval_partition_date(*BUSY_PERIOD_COLS),
)


def build_call_ingestion_job(
    call_feed: DataFrame, rule: EpochRule = DEFAULT_EPOCH_RULE
) -> StreamJob:
    """Build a job that appends deduplicated complete calls to `CLEAN_CALLS_TABLE`.

    Incomplete rows go to `INCOMPLETE_CALLS_TABLE`. Duplicates can arrive arbitrarily late.
    Streaming deduplication would need unbounded state and would send all duplicates of a call to
    one task, so each batch is checked against the stored date partitions instead.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        incomplete_calls = batch.withColumn("reason", incomplete_reason()).dropna(
            subset="reason"
        )
        run_concurrently(
            store.spark,
            lambda: append_new_rows(store, CLEAN_CALLS_TABLE, clean_calls(batch, rule)),
            lambda: store.append(INCOMPLETE_CALLS_TABLE, incomplete_calls),
        )

    return StreamJob(call_feed, process_batch)


def slow_answer_alerts(
    call_feed: DataFrame,
    directory: DataFrame,
    *,
    slow_seconds: int = TARGET_WAIT_SECONDS,
    min_calls: int = 10,
    max_slow_share: float = 0.2,
    rule: EpochRule = DEFAULT_EPOCH_RULE,
) -> StreamJob:
    """Build a job that records windows with too many slow answers per centre in `ALERTS_TABLE`.

    Windows are one hour long and slide by 15 minutes. An alert is retracted if later calls clear
    it. Any window can receive late calls, so streaming state could never be evicted. Instead,
    15-minute totals are stored in `QUARTER_HOUR_WAITS_TABLE` and each batch recomputes only the
    affected windows.
    """
    slow_share = F.col("slow_calls") / F.col("calls")
    should_alert = (F.col("calls") >= min_calls) & (slow_share > max_slow_share)

    def explode_windows(quarter_totals: DataFrame) -> DataFrame:
        window_starts = (
            add_seconds("quarter_start", -offset) for offset in range(0, HOUR, QUARTER)
        )
        return quarter_totals.withColumn(
            "window_start", F.explode(F.array(*window_starts))
        )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        quarter_start = time_bucket_start(
            time_bucket(RING_TIME_COL, QUARTER), QUARTER
        ).alias("quarter_start")
        batch_totals = materialize(
            batch.groupBy("centre_id", quarter_start).agg(
                *alias_columns(
                    row_count=F.count("*"),
                    slow_calls=F.count_if(F.col(WAIT_TIME_COL) > slow_seconds),
                ),
                F.max(WAIT_TIME_COL).alias("max_wait_time"),
            )
        )
        nearby_days = {
            day.toordinal() + offset
            for day in QUARTER_HOUR_WAITS_TABLE.days_of(batch_totals)
            for offset in (-1, 0, 1)
        }
        stored_totals = store.read(
            QUARTER_HOUR_WAITS_TABLE,
            [
                d
                for d in store.days(QUARTER_HOUR_WAITS_TABLE)
                if d.toordinal() in nearby_days
            ],
        )
        affected_windows = (
            explode_windows(
                union_by_name(
                    stored_totals, batch_totals.withColumn("touched", F.lit(True))
                )
            )
            .groupBy(*ALERTS_TABLE.key)
            .agg(
                *alias_columns(
                    calls=F.sum("row_count"), slow_calls=F.sum("slow_calls")
                ),
                *alias_columns(
                    max_wait_time=F.max("max_wait_time"), touched=F.max("touched")
                ),
            )
            .filter("touched")
            .withColumn("added", should_alert)
        )
        run_concurrently(
            store.spark,
            lambda: apply_changes(store, ALERTS_TABLE, materialize(affected_windows)),
            lambda: upsert_totals(
                store, QUARTER_HOUR_WAITS_TABLE, batch_totals, maxima=["max_wait_time"]
            ),
        )

    calls = clean_calls(call_feed, rule).dropna(subset=WAIT_TIME_COL)
    return StreamJob(with_centre(calls, directory), process_batch)


def busy_spells(
    call_feed: DataFrame, pause_seconds: int = 60, rule: EpochRule = DEFAULT_EPOCH_RULE
) -> StreamJob:
    """Build a job that sessionizes each station's calls into `BUSY_PERIODS_TABLE`.

    A gap of `pause_seconds` ends a busy period. Each batch is merged with the stored periods within
    that gap, so a late call can merge two existing periods.
    """

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        call_intervals = build_call_intervals(clean_calls(batch, rule))
        if not store.days(BUSY_PERIODS_TABLE):
            store.append(
                BUSY_PERIODS_TABLE, merge_busy_intervals(call_intervals, pause_seconds)
            )
            return
        search_ranges = call_intervals.select(
            "station_id",
            add_seconds("spell_start", -pause_seconds).alias("since"),
            add_seconds("spell_end", pause_seconds).alias("until"),
        )
        stored_periods = materialize(
            read_candidate_intervals(
                store,
                BUSY_PERIODS_TABLE,
                ["station_id"],
                BUSY_PERIOD_COLS,
                search_ranges,
            )
        )
        merged_periods = merge_busy_intervals(
            union_by_name(stored_periods, call_intervals), pause_seconds
        )
        apply_changes(
            store,
            BUSY_PERIODS_TABLE,
            materialize(difference(stored_periods, merged_periods)),
        )

    return StreamJob(call_feed, process_batch)


def build_call_corrections_job(update_feed: DataFrame) -> StreamJob:
    """Build a job that upserts updates into the table populated by `load_current_calls`."""
    return StreamJob(update_feed, upsert_calls)

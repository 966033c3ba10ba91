"""Test the shuffle volume and correctness of processed table backfills and refreshes."""

from __future__ import annotations

from datetime import date

import pytest

from ringdesk.jobs import merging, processed_table, session_table
from ringdesk.jobs.processed_table import PROCESSED
from ringdesk.jobs.session_table import SESSIONS, merge_activity
from ringdesk.operators import joins
from ringdesk.plans import incremental, sql
from ringdesk.plans.logs import Logs
from ringdesk.processing import enrichment
from ringdesk.processing.sessions import build_sessions
from ringdesk.sources.schemas import AGENT_ACTIVITY
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_call,
    frame,
    add_seconds,
    count_shuffled_rows,
    run_with_stage_metrics,
    write_tables,
)

ACTIVITY = [
    make_action("A", at("08:00"), "login", "S1"),
    make_action("B", at("08:00"), "login", "S2"),
    make_action("C", at("22:00"), "login", "S3"),
    make_action("C", at("2025-09-02 14:00"), "logout", "S3"),
]
LATE_ACTIVITY = [
    make_action("B", at("09:00"), "logout", "S2"),
    make_action("D", at("2025-09-02 11:00"), "login", "S3"),
    make_action("D", at("2025-09-02 13:00"), "logout", "S3"),
    make_action("E", at("09:00"), "logout", "S4"),
]
NOON_TIMESTAMPS = [at("12:00"), at("2025-09-02 12:00")]


def make_logs(spark, folder, num_unaffected: int) -> Logs:
    """Write logs with a few calls, including duplicates and invalid timestamps.

    Adds `num_unaffected` more calls at a station with no late-arriving activity.
    """
    calls = [
        make_call("c", noon, f"S{station}")
        for noon in NOON_TIMESTAMPS
        for station in range(1, 6)
    ] * 2
    calls += [(*row[:2], 1e300, *row[3:]) for row in calls[:5]]
    calls += [
        make_call(f"c{i}", NOON_TIMESTAMPS[i % 2], "S1") for i in range(num_unaffected)
    ]
    late_rows = [(i, add_seconds(0), *row) for i, row in enumerate(LATE_ACTIVITY)]
    tables = {"call_log": calls, "agent_activity": ACTIVITY, "late_activity": late_rows}
    return Logs(spark, write_tables(folder, **tables))


def test_backfill_writes_partitions_without_extra_shuffle(store, tmp_path, salted):
    logs = make_logs(store.spark, tmp_path / "data", 5000)
    merge_activity(store, logs.activity)

    def run_backfill():
        processed_table.backfill(store, logs.calls)
        return store.read(PROCESSED)

    result, stages = run_with_stage_metrics(store.spark, run_backfill)
    assert_matches_sql(result, logs.folder, sql.load_statement("calls_enriched"))
    assert (
        count_shuffled_rows(stages) < 2.2 * 5000
    ), "once for the agents and once for the staffing"


def test_refresh_matches_and_shuffles_only_affected_calls(store, tmp_path, monkeypatch):
    logs = make_logs(store.spark, tmp_path / "data", 5000)
    merge_activity(store, logs.activity)
    processed_table.backfill(store, logs.calls)
    captured_dfs = []
    assign_calls = enrichment.assign_calls

    def spy_assign_calls(calls_df, *args):
        captured_dfs.append(calls_df)
        return assign_calls(calls_df, *args)

    def run_refresh():
        processed_table.refresh(store, logs.calls, logs.table("late_activity"))
        return store.read(PROCESSED)

    monkeypatch.setattr(enrichment, "assign_calls", spy_assign_calls)
    result, stages = run_with_stage_metrics(store.spark, run_refresh)
    assert_matches_sql(result, logs.folder, sql.load_statement("enriched_late_refresh"))
    assert count_shuffled_rows(stages) < 1000
    assert [calls_df.count() for calls_df in captured_dfs] == [11]
    folders = store.folders_in_use()
    assert processed_table.refresh(store, logs.calls, logs.table("late_activity")) == []
    assert store.folders_in_use() == folders


def test_partition_is_fully_recomputed_if_sessions_changed_outside_refresh(
    store, tmp_path
):
    logs = make_logs(store.spark, tmp_path / "data", 0)
    merge_activity(store, logs.activity)
    processed_table.backfill(store, logs.calls)
    merge_activity(store, frame(store.spark, LATE_ACTIVITY[:1], AGENT_ACTIVITY))
    late_df = frame(store.spark, LATE_ACTIVITY[1:], AGENT_ACTIVITY)
    refreshed_dates = processed_table.refresh(store, logs.calls, late_df)
    assert refreshed_dates == [date(2025, 9, 1), date(2025, 9, 2), None]
    assert_matches_sql(
        store.read(PROCESSED), logs.folder, sql.load_statement("enriched_late_refresh")
    )


def test_large_table_refresh_path_handles_edge_cases(
    store, odd_data, salted, monkeypatch
):
    monkeypatch.setattr(merging, "SMALL_REWRITE_BYTES", 0)
    monkeypatch.setattr(session_table, "SMALL_LOG_ROWS", 0)
    # A filter this small produces many false positives for unaffected days.
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", 1)
    result = incremental.enriched_late_refresh(store.spark, odd_data, store.folder)
    assert_matches_sql(result, odd_data, sql.load_statement("enriched_late_refresh"))
    logs = Logs(store.spark, odd_data)
    all_activity_df = logs.activity.union(
        logs.table("late_activity").select(*AGENT_ACTIVITY)
    )
    assert_rows_equal(store.reopen().read(SESSIONS), build_sessions(all_activity_df))


@pytest.mark.parametrize("word_bits, most_shuffled", [(20, 1000), (1, 11_000)])
def test_sparse_anti_join_is_exact(
    spark, salted, monkeypatch, word_bits, most_shuffled
):
    monkeypatch.setattr(joins, "FILTER_WORD_BITS", word_bits)
    # With very few rows per salt, sampling for hot keys would shuffle every row again.
    spark.conf.unset(joins.ROWS_PER_SALT_SETTING)
    df = spark.range(10_000)
    lookup_df = spark.range(0, 10_000, 100)
    result, stages = run_with_stage_metrics(
        spark, lambda: joins.sparse_lookup(df, lookup_df, ["id"], "left_anti")
    )
    assert_rows_equal(result, df.filter("id % 100 != 0"))
    assert count_shuffled_rows(stages) < most_shuffled

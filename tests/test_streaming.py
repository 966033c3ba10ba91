"""Test that streaming jobs converge to the batch result regardless of arrival order or restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from ringdesk.jobs.session_table import UNREADABLE_ACTIVITY
from ringdesk.plans import streams
from ringdesk.plans.catalog import QUERIES, STREAMS, load_query_statements
from ringdesk.plans.logs import TABLES
from ringdesk.processing.cleaning import clean_calls
from ringdesk.sources.schemas import CALL_LOG, STATIONS
from ringdesk.sources.store import MAX_DIRS_PER_DAY, TableStore
from ringdesk.streaming import calls
from ringdesk.streaming.runner import StreamJob, read_feed
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_call,
    append_table_file,
    frame,
    read_table,
)

# Streaming source tables by job. Jobs not listed here stream only the call log.
FEEDS = {
    "stream_call_corrections": ["call_updates"],
    "stream_sessions": ["agent_activity"],
    "stream_station_presence": ["agent_activity"],
    "stream_call_session_match": ["call_log", "agent_activity"],
}


@pytest.mark.parametrize("name", STREAMS)
def test_late_rows_and_restarts_do_not_change_result(
    spark, mixed_data, tmp_path, store, name
):
    feeds = FEEDS.get(name, ["call_log"])
    for table in TABLES.keys() - feeds:
        append_table_file(tmp_path, table, read_table(mixed_data, table))
    # Each batch spans the full event-time range.
    for batch_index in range(2):
        for table in feeds:
            append_table_file(
                tmp_path, table, read_table(mixed_data, table)[batch_index::2]
            )
        result = QUERIES[name](spark, str(tmp_path), store.folder)
    assert_matches_sql(result, mixed_data, load_query_statements()[name])


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, store, monkeypatch, committed
):
    append_table_file(tmp_path, "call_log", [make_call("c", at("10:00"))] * 2)
    original_commit = TableStore.commit

    def fail_commit(self):
        if committed:
            original_commit(self)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", fail_commit)
        streams.stream_busy_spells(spark, str(tmp_path), store.folder)
    busy_intervals_df = streams.stream_busy_spells(spark, str(tmp_path), store.folder)
    assert_rows_equal(busy_intervals_df, [("S1", at("10:00"), at("10:01"), 2, 120)])


@pytest.mark.parametrize("pickup", ["10:05", "0001-01-01 00:05"])
def test_alert_is_retracted_when_later_calls_invalidate_it(
    spark, tmp_path, store, pickup
):
    append_table_file(tmp_path, "stations", [("S1", 1, "North")])
    for wait_times, expected_count in (([16] * 3 + [15] * 7, 4), ([0] * 5, 0)):
        append_table_file(
            tmp_path,
            "call_log",
            [make_call("c", at(pickup), wait=wait) for wait in wait_times],
        )
        active_alerts_df = streams.stream_slow_answer_alerts(
            spark, str(tmp_path), store.folder
        )
        assert active_alerts_df.count() == expected_count


def test_session_match_is_added_and_retracted_as_activity_arrives(
    spark, tmp_path, store
):
    append_table_file(tmp_path, "call_log", [make_call("c", at("10:00"))])
    for event, expected_agent in (
        (make_action("A", at("11:00"), "logout"), None),
        (make_action("A", at("08:00"), "login"), "A"),
        (make_action("A", at("09:00"), "logout"), None),
    ):
        append_table_file(tmp_path, "agent_activity", [event])
        matches_df = streams.stream_call_session_match(
            spark, str(tmp_path), store.folder
        )
        assert_rows_equal(
            matches_df.select("call_id", "agent_id"), [("c", expected_agent)]
        )


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, store):
    append_table_file(tmp_path, "call_log", [make_call("fresh", at("10:00"))])
    streams.stream_call_intake(spark, str(tmp_path), store.folder)
    append_table_file(tmp_path, "call_log", [make_call("stale", at("10:00"))])
    os.utime(tmp_path / "call_log.parquet" / "1.parquet", (0, 0))
    assert streams.stream_call_intake(spark, str(tmp_path), store.folder).count() == 2


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_sessions(spark, str(tmp_path))


def test_malformed_activity_is_quarantined(spark, tmp_path, store):
    malformed_row = ("A", "noon", "login", "S1")
    append_table_file(tmp_path, "agent_activity", [malformed_row])
    assert streams.stream_sessions(spark, str(tmp_path), store.folder).isEmpty()
    assert_rows_equal(store.reopen().read(UNREADABLE_ACTIVITY), [malformed_row])


def test_csv_backlog_is_ingested_in_micro_batches(spark, tmp_path, store):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    duplicate_line = ",".join(map(str, make_call("copy", at("10:00"))))
    for name in ("first", "second"):
        (input_dir / f"{name}.csv").write_text(
            "\n".join([",".join(CALL_LOG), duplicate_line, f"{name},1,,,,,"])
        )
    stream_df = read_feed(spark, str(input_dir), CALL_LOG, "csv", bytes_per_batch=1)
    store = calls.build_call_ingestion_job(stream_df).catch_up(store)
    assert store.version == 2
    assert_rows_equal(
        store.read(calls.CLEAN_CALLS_TABLE).select("call_id"), [("copy",)]
    )
    rejected_df = store.read(calls.INCOMPLETE_CALLS_TABLE).select("call_id", "reason")
    assert_rows_equal(rejected_df, [("first", "unanswered"), ("second", "unanswered")])


def test_folder_count_stays_bounded_across_many_batches(spark, tmp_path, store):
    for i in range(20):
        append_table_file(tmp_path, "call_log", [make_call(f"c{i}", at("10:00"))])
    stream_df = read_feed(
        spark, f"{tmp_path}/call_log.parquet", CALL_LOG, bytes_per_batch=1
    )
    job = StreamJob(
        clean_calls(stream_df),
        lambda table_store, batch_df: table_store.append(
            calls.CLEAN_CALLS_TABLE, batch_df
        ),
    )
    store = job.catch_up(store)
    assert store.version == store.read(calls.CLEAN_CALLS_TABLE).distinct().count() == 20
    assert len(store.folders_in_use()) <= MAX_DIRS_PER_DAY


def test_alerts_query_has_no_stateful_operators(spark, tmp_path, store):
    append_table_file(tmp_path, "call_log", [make_call("c", at("10:00"))])
    stream_df = read_feed(spark, f"{tmp_path}/call_log.parquet", CALL_LOG)
    job = calls.slow_answer_alerts(stream_df, frame(spark, [("S1", 1, None)], STATIONS))
    query = job.start(store.folder)
    query.awaitTermination()
    assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators

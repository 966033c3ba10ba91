"""Incremental jobs: idempotency, out-of-order data and failure recovery."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from ringdesk.cli import main
from ringdesk.functions.clock import to_local_date
from ringdesk.jobs import corrections, ingest, processed_table, score_history
from ringdesk.jobs.compact import write_downcast_log
from ringdesk.jobs.processed_table import PROCESSED
from ringdesk.jobs.session_table import (
    ACTIONS,
    SESSIONS,
    UNREADABLE_ACTIVITY,
    merge_activity,
    publish_sessions,
)
from ringdesk.plans import sql
from ringdesk.plans.logs import Logs
from ringdesk.processing import revisions
from ringdesk.processing.cleaning import clean_calls, find_integral_columns
from ringdesk.processing.sessions import build_sessions
from ringdesk.sources.schemas import (
    AGENT_ACTIVITY,
    CALL_LOG,
    CALL_UPDATES,
    PICKUP_TIME_COL,
)
from ringdesk.sources.store import TableStore
from tests.odd_rows import CALL_LINES, MALFORMED_TIMESTAMPS
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_call,
    frame,
    add_seconds,
    read_table,
    to_sorted_rows,
    write_tables,
)


def paths(data_dir: str, store: TableStore, **tables: str) -> list[str]:
    """Build CLI options for the store and the given Parquet tables in a data directory."""
    table_options = (
        f"--{option.replace('_', '-')}={data_dir}/{name}.parquet"
        for option, name in tables.items()
    )
    return [*table_options, f"--store={store.folder}", "--format=parquet"]


@pytest.mark.parametrize(
    "start, merge, read, statement",
    [
        ("load_history", "extend_history", "version_history", "call_version_history"),
        ("load_traffic", "adjust_traffic", "station_hours", "station_hour_totals"),
    ],
)
def test_merge_handles_out_of_order_and_duplicate_updates(
    store, odd_data, start, merge, read, statement
):
    logs = Logs(store.spark, odd_data)
    updates = logs.table("call_updates")
    is_even = F.col("update_id") % 2 == 0
    getattr(corrections, start)(store, logs.call_log)
    for batch_filter in (is_even, ~is_even, is_even):
        getattr(corrections, merge)(store.reopen(), updates.filter(batch_filter))
    result = getattr(corrections, read)(store.reopen())
    assert_matches_sql(result, odd_data, sql.load_statement(statement))


def test_version_history_is_correct_when_updates_span_slices(
    store, odd_data, monkeypatch
):
    monkeypatch.setattr(revisions, "UPDATES_PER_SLICE", 3)
    logs = Logs(store.spark, odd_data)
    corrections.load_history(store, logs.call_log)
    corrections.extend_history(store, logs.table("call_updates"))
    history = corrections.version_history(store)
    assert_matches_sql(history, odd_data, sql.load_statement("call_version_history"))


def test_repeated_merge_does_not_rewrite_data(store, odd_data):
    options = paths(odd_data, store, calls="call_log", updates="call_updates")
    main(["merge-updates", "current", *options])
    initial_folders = store.reopen().folders_in_use()
    main(["merge-updates", "current", *options])
    store = store.reopen()
    assert store.folders_in_use() == initial_folders
    assert_matches_sql(
        corrections.current_calls(store), odd_data, sql.load_statement("current_calls")
    )
    null_id_rows = [row for row in read_table(odd_data, "call_log") if row[0] is None]
    assert_rows_equal(store.read(corrections.CALLS_WITHOUT_ID), null_id_rows)
    with pytest.raises(SystemExit):
        main(["merge-updates", "history", *options])


def test_small_upsert_writes_only_changed_rows(store):
    call_rows = [make_call(f"c{i}", add_seconds(i * 5000)) for i in range(300)]
    corrections.load_current_calls(store, frame(store.spark, call_rows, CALL_LOG))
    initial_folders = set(store.folders_in_use())
    newer, older = (
        (update_id, add_seconds(update_id), *make_call("c7", add_seconds(update_id)))
        for update_id in (2, 1)
    )
    for batch in (
        [newer, (3, add_seconds(0), *make_call("new", add_seconds(0)))],
        [older],
        [newer],
    ):
        corrections.merge_updates(store, frame(store.spark, batch, CALL_UPDATES))
    assert initial_folders < set(store.folders_in_use())
    assert (
        store.spark.read.parquet(*set(store.folders_in_use()) - initial_folders).count()
        == 2
    )
    current_df = corrections.current_calls(store)
    assert current_df.count() == 301
    assert_rows_equal(
        current_df.select("call_id", "update_id").dropna(), [("c7", 2), ("new", 3)]
    )


def test_session_merge_prunes_partitions_despite_outlier_timestamp(store, monkeypatch):
    shifts = [
        make_action(agent, add_seconds(86_400 * day + 3600 * hour), action)
        for agent in "AB"
        for day in range(30)
        for hour, action in ((8, "login"), (14, "logout"))
    ]
    merge_activity(store, frame(store.spark, shifts, AGENT_ACTIVITY))
    late_rows = [
        make_action("A", at("2025-09-28 09:00"), "logout"),
        make_action("B", at("1970-01-01"), "login"),
    ]
    days_read, original_read = set(), store.read

    def spy_read(table, days=None):
        days_read.update(days if table is ACTIONS else ())
        return original_read(table, days)

    monkeypatch.setattr(store, "read", spy_read)
    merge_activity(store, frame(store.spark, late_rows, AGENT_ACTIVITY))
    assert len(days_read) <= 8
    all_activity_df = frame(store.spark, shifts + late_rows, AGENT_ACTIVITY)
    assert_rows_equal(store.read(SESSIONS), build_sessions(all_activity_df))


def test_session_merge_handles_sparse_out_of_order_activity(store):
    rng = Random(7)
    actions = ["login", "login", "logout", "break"]
    rows = [
        make_action(
            rng.choice("ABCD"),
            add_seconds(43_200 * rng.randrange(90)),
            rng.choice(actions),
        )
        for _ in range(130)
    ]
    for batch in (
        rows[:110],
        rows[105:120],
        [*rows[120:], make_action("E", add_seconds(0), "login")],
    ):
        merge_activity(store, frame(store.spark, batch, AGENT_ACTIVITY))
    all_activity_df = frame(store.spark, rows + batch, AGENT_ACTIVITY)
    assert_rows_equal(store.read(SESSIONS), build_sessions(all_activity_df))


def test_backfill_reprocesses_only_changed_dates(store, tmp_path):
    call_rows = [make_call("c", add_seconds(86_400 * day)) for day in range(3)]
    activity = [make_action("A", add_seconds(0), "login")]
    publish_sessions(store, frame(store.spark, activity, AGENT_ACTIVITY))
    initial_logs = Logs(
        store.spark, write_tables(tmp_path / "first", call_log=call_rows)
    )
    processed_table.backfill(store, initial_logs.calls)
    new_rows = [
        make_call("late", at("2025-09-02 10:00")),
        make_call("new", at("2025-09-09 10:00")),
    ]
    updated_dir = write_tables(
        tmp_path / "grown", call_log=new_rows + call_rows, agent_activity=activity
    )
    reprocessed_dates = processed_table.backfill(
        store, Logs(store.spark, updated_dir).calls
    )
    assert reprocessed_dates == [date(2025, 9, 2), date(2025, 9, 9)]
    assert_matches_sql(
        store.read(PROCESSED), updated_dir, sql.load_statement("calls_enriched")
    )


@pytest.mark.parametrize("undated", [True, False])
def test_backfill_checksums_only_calls_in_date_range(store, monkeypatch, undated):
    checksums = {}
    original_day_marks = processed_table._day_marks

    def spy_day_marks(calls):
        checksums.update(original_day_marks(calls))
        return checksums

    monkeypatch.setattr(processed_table, "_day_marks", spy_day_marks)
    call_rows = [make_call("c", add_seconds(86_400 * day)) for day in range(4)]
    call_rows.append((*call_rows[0][:2], float("nan"), *call_rows[0][3:]))
    publish_sessions(
        store,
        frame(store.spark, [make_action("A", add_seconds(0), "login")], AGENT_ACTIVITY),
    )
    calls = clean_calls(frame(store.spark, call_rows, CALL_LOG))
    days = [date(2025, 9, 2), date(2025, 9, 3)]
    processed_dates = processed_table.backfill(store, calls, *days, undated=undated)
    assert processed_dates == days + [None] * undated and set(checksums) == set(
        processed_dates
    )


def test_refresh_resumes_after_failure_between_steps(store, monkeypatch):
    call_rows = [make_call("c", add_seconds(86_400 * day)) for day in (1, 2)]
    calls = clean_calls(frame(store.spark, call_rows, CALL_LOG))
    merge_activity(
        store,
        frame(store.spark, [make_action("A", add_seconds(0), "login")], AGENT_ACTIVITY),
    )
    processed_table.backfill(store, calls)
    late_activity_df = frame(
        store.spark, [make_action("A", add_seconds(5), "logout")], AGENT_ACTIVITY
    )

    def fail_on_last_commit():
        if store.version > 3:
            raise ConnectionError
        TableStore.commit(store)

    monkeypatch.setattr(store, "commit", fail_on_last_commit)
    with pytest.raises(ConnectionError):
        processed_table.refresh(store, calls, late_activity_df, days_per_step=1)
    assert processed_table.refresh(store.reopen(), calls, late_activity_df) == [
        date(2025, 9, 3)
    ]
    assert_rows_equal(
        store.reopen().read(PROCESSED).select("agent_id"), [(None,), (None,)]
    )


def test_ingest_loads_files_once_and_preserves_malformed_lines(store, odd_data):
    lines = Logs(store.spark, odd_data).table("call_lines")
    ingest.load_call_files(store, lines.filter("file_name = 'odd.csv'"))
    main(["query", "call_csv_ingest", f"--data={odd_data}", f"--store={store.folder}"])
    store = store.reopen()
    counts = store.read(ingest.CALLS).groupBy("file_name").count()
    assert_rows_equal(counts, [("odd.csv", 4), ("tidy.csv", 1)])
    malformed_lines = [(line_no, CALL_LINES[line_no - 2]) for line_no in (5, 9, 10, 11)]
    assert_rows_equal(
        store.read(ingest.BAD_CALL_LINES).select("line_no", "line_text"),
        malformed_lines,
    )


def test_backfill_resumes_from_last_commit_after_failure(store, odd_data, monkeypatch):
    logs = Logs(store.spark, odd_data)
    publish_sessions(store, logs.activity)
    quarantined = {row[1] for row in to_sorted_rows(store.read(UNREADABLE_ACTIVITY))}
    assert quarantined == {*MALFORMED_TIMESTAMPS, None}

    def fail_after_first_commit():
        if store.version > 1:
            raise ConnectionError
        TableStore.commit(store)

    monkeypatch.setattr(store, "commit", fail_after_first_commit)
    with pytest.raises(ConnectionError):
        processed_table.backfill(store, logs.calls, days_per_step=3)
    reopened_store = store.reopen()
    days = PROCESSED.days_of(logs.calls)
    assert processed_table.list_processed_days(reopened_store) == days[:3]
    # This step size puts calls with a null pickup time in a separate final step.
    assert (
        processed_table.backfill(
            reopened_store, logs.calls, days_per_step=len(days) - 4
        )
        == days[3:]
    )
    assert_matches_sql(
        reopened_store.read(PROCESSED), odd_data, sql.load_statement("calls_enriched")
    )


def test_late_activity_reprocesses_only_affected_dates(store, tmp_path, capsys):
    noon_times = [at(f"2025-09-0{day} 12:00") for day in range(1, 6)]
    late_rows = [
        make_action("A", at("2025-09-04 08:00"), "logout"),
        make_action("B", noon_times[4], "logout", "S2"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        call_log=[
            *(make_call("c", noon) for noon in noon_times),
            make_call("new", noon_times[1], "S2"),
        ],
        agent_activity=[make_action("A", at("08:00"), "login")],
        late_activity=[(i, noon_times[4], *row) for i, row in enumerate(late_rows)],
    )
    main(
        [
            "backfill",
            *paths(data_dir, store, calls="call_log", activity="agent_activity"),
        ]
    )
    capsys.readouterr()
    for expected_dates in ("2025-09-02, 2025-09-04, 2025-09-05", "none"):
        main(
            [
                "refresh",
                *paths(
                    data_dir, store, calls="call_log", late_activity="late_activity"
                ),
            ]
        )
        assert capsys.readouterr().out == f"dates redone: {expected_dates}\n"
    expected_agents = ["A", "A", "A", None, None]
    stored_df = store.reopen().read(PROCESSED).select(PICKUP_TIME_COL, "agent_id")
    assert_rows_equal(
        stored_df, [*zip(noon_times, expected_agents), (noon_times[1], None)]
    )

    main(["score-history", f"--store={store.folder}", "--last=2025-09-02"])
    history = score_history.read_cumulative_scores(store.reopen()).select(
        "score_date", "total_calls"
    )
    assert_rows_equal(history, [(date(2025, 9, 1), 1), (date(2025, 9, 2), 2)])


def test_merge_into_sessions_published_as_complete_raises(store):
    activity = frame(
        store.spark, [make_action("A", at("08:00"), "login")], AGENT_ACTIVITY
    )
    publish_sessions(store, activity)
    with pytest.raises(ValueError):
        merge_activity(store, activity)


def test_score_history_handles_out_of_order_and_overlapping_batches(store, odd_data):
    attributed_df = Logs(store.spark, odd_data).credited()
    pickup_date = to_local_date(PICKUP_TIME_COL)
    split_date = date(2025, 9, 7)
    for date_filter in (
        pickup_date < split_date,
        pickup_date > split_date,
        pickup_date <= split_date,
    ):
        score_history.extend_score_history(
            store.reopen(), attributed_df.filter(date_filter)
        )
    history = score_history.read_cumulative_scores(store.reopen())
    assert_matches_sql(history, odd_data, sql.load_statement("agent_scores_to_date"))


def test_downcasts_only_integral_epoch_columns(spark, tmp_path):
    rows = [("a", 1.5, 2e12, *[None] * 4), ("b", 2.0, None, *[None] * 4)]
    write_downcast_log(frame(spark, rows, CALL_LOG), str(tmp_path))
    downcast_df = spark.read.parquet(str(tmp_path / "call_log"))
    assert dict(downcast_df.dtypes) == {**CALL_LOG, "pick_up_timestamp_unix": "bigint"}
    assert_rows_equal(downcast_df, rows)
    candidate_cols = [*CALL_LOG, "absent"]
    assert find_integral_columns(
        downcast_df.fillna(1.5, "latitude"), candidate_cols
    ) == ["longitude"]

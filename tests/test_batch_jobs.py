"""End-to-end CLI tests for the three main jobs, using CSV input and precomputed expected values."""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path

import pytest

from ringdesk.cli import main
from ringdesk.sources.schemas import CALL_LOG
from tests.support import make_action, at, make_call, add_seconds

CALLS = [
    make_call("C1", at("05:00:05"), "S1", wait=5, duration=120),
    ("C2", 1756720800000.0, 1756720810000.0, "2025-09-01 05:01:00", 15.0, -106.0, "S2"),
    make_call("at logout", at("05:59"), "S3", wait=0, duration=660),
    make_call("at login", at("06:00"), "S4", wait=0, duration=300),
    make_call("left open", at("2025-09-04 00:00:30"), "S13", wait=30, duration=570),
    make_call("after hours", at("2025-09-04 00:00:30"), "S1", wait=30, duration=570),
    ("unanswered", 1756720800.5, None, None, None, None, None),
    make_call("elsewhere", at("05:00:01"), "S99"),
    make_call("no station", at("05:00:01"), None),
]


def make_shift_activity() -> list[tuple]:
    """Build three days of four shifts (five agents, three stations each), missing three logouts."""
    rows = []
    for shift, station in product(range(12), range(1, 16)):
        agent_id = f"A{4 * ((station - 1) % 5) + 1 + shift % 4}"
        shift_start = shift * 21_600
        rows.append(
            make_action(agent_id, add_seconds(shift_start), "login", f"S{station}")
        )
        if shift < 11 or station < 13:
            rows.append(
                make_action(
                    agent_id, add_seconds(shift_start + 21_540), "logout", f"S{station}"
                )
            )
    return rows


def write_file(path: Path, header, rows) -> str:
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    return str(path)


def read_output(path: Path, *columns: str) -> list[tuple]:
    """Read the given columns from a CSV file or directory, preserving row order."""
    files = sorted(path.glob("*.csv")) if path.is_dir() else [path]
    rows = (
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    )
    return [tuple(row[column] for column in columns) for row in rows]


def numbers(rows) -> list[float]:
    return [float(value) for row in rows for value in row]


def run_enrichment(work_dir: Path, calls, *options: str) -> Path:
    activity_header = [
        "call_taker_id",
        "timestamp",
        "action_type",
        "call_taker_station_id",
    ]
    input_args = [
        *("--calls", write_file(work_dir / "calls.csv", CALL_LOG, calls)),
        *(
            "--activity",
            write_file(
                work_dir / "activity.csv",
                activity_header,
                [*make_shift_activity(), ("A1", "noon")],
            ),
        ),
    ]
    main(["enrich", *input_args, "--output", str(work_dir / "out"), *options])
    return work_dir / "out"


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return run_enrichment(tmp_path_factory.mktemp("batch"), CALLS)


def test_enriches_calls_with_agent_and_staffing(output):
    columns = ["call_id", "agent_id", "pickup_timestamp", "total_number_of_agents"]
    assert sorted(read_output(output / "processed_calls", *columns)) == [
        ("C1", "A1", "2025-09-01 05:00:05", "15"),
        ("C2", "A5", "2025-09-01 05:00:10", "15"),
        ("after hours", "", "2025-09-04 00:00:30", "3"),
        ("at login", "A14", "2025-09-01 06:00:00", "15"),
        ("at logout", "", "2025-09-01 05:59:00", "0"),
        ("left open", "A12", "2025-09-04 00:00:30", "3"),
    ]


def test_casts_epoch_column_to_integer_only_if_all_raw_values_are_integral(output):
    epoch_columns = ["ring_timestamp_unix", "pick_up_timestamp_unix"]
    for ring_epoch, pickup_epoch in read_output(
        output / "processed_calls", *epoch_columns
    ):
        assert pickup_epoch.isdigit() and not ring_epoch.isdigit()


def test_reports_row_counts_in_stage_order(output):
    assert read_output(output / "stage_counts", "stage", "row_count") == [
        ("calls_loaded", "9"),
        ("calls_cleaned", "7"),
        ("activity_loaded", "358"),
        ("sessions_built", "180"),
        ("calls_validated", "6"),
        ("calls_enriched", "6"),
    ]


def test_reports_unassigned_calls_and_malformed_rows(output):
    summary_columns = [
        "scope",
        "total_calls",
        "unassigned_calls",
        "null_station_calls",
        "outside_sessions",
    ]
    assert read_output(output / "unassigned_summary", *summary_columns) == [
        ("job", "6", "2", "0", "2"),
        ("with_null_stations", "7", "3", "1", "2"),
    ]
    assert dict(read_output(output / "unassigned_calls", "call_id", "reason")) == {
        "after hours": "no_agent",
        "at logout": "no_agent",
        "no station": "no_station",
    }
    calls_outside_sessions = read_output(output / "calls_outside_sessions", "call_id")
    assert sorted(calls_outside_sessions) == [("after hours",), ("at logout",)]
    assert read_output(output / "unreadable_activity", "action_timestamp") == [
        ("noon",)
    ]


def test_busy_hours_output_is_chronological(output, tmp_path):
    main(
        [
            "busy-hours",
            "--processed",
            str(output / "processed_calls"),
            "--output",
            str(tmp_path),
        ]
    )
    hourly_rows = read_output(
        tmp_path / "hourly_load", "pickup_hour", "avg_agents", "erlangs"
    )
    assert numbers(hourly_rows) == pytest.approx(
        [*(5, 10, 830 / 36_000), *(6, 15, 300 / 54_000), *(0, 3, 1140 / 10_800)]
    )
    daily_rows = read_output(tmp_path / "daily_load", "call_count", "erlangs")
    assert numbers(daily_rows) == pytest.approx(
        [*(4, 1130 / 86_400 / 11.25), *(2, 1140 / 86_400 / 3)]
    )


def test_agents_are_scored_and_ranked(output, tmp_path):
    processed_path = str(output / "processed_calls")
    main(
        ["agent-performance", "--processed", processed_path, "--output", str(tmp_path)]
    )
    columns = [
        *("productivity_index_norm", "rank_nrpi", "absolute_productivity", "rank_aps"),
        *("composite_score", "rank_composite"),
    ]
    rows = read_output(tmp_path / "agent_performance", "agent_id", *columns)
    assert {agent_id: numbers([scores]) for agent_id, *scores in rows} == {
        "A14": pytest.approx([1.0, 1, 12.0, 3, 9.8, 3]),
        "A5": pytest.approx([0.5376040195, 2, 71.8005540166, 1, 57.7994459834, 1]),
        "A1": pytest.approx([0.4065918250, 3, 29.9583911234, 2, 24.1997226075, 2]),
        "A12": pytest.approx([0.0, 4, 6.2635928665, 4, 5.2509786864, 4]),
    }


def test_downstream_job_reads_processed_calls_as_parquet(spark, tmp_path):
    output_dir = run_enrichment(tmp_path, CALLS, "--output-format=parquet")
    path_args = [f"--processed={output_dir}/processed_calls", f"--output={output_dir}"]
    main(["busy-hours", *path_args, "--format=parquet"])
    daily_rows = read_output(output_dir / "daily_load", "pickup_date", "call_count")
    assert daily_rows == [("2025-09-01", "4"), ("2025-09-04", "2")]


def test_rerun_overwrites_output_and_preserves_unrelated_files(spark, tmp_path):
    output_dir = run_enrichment(tmp_path, CALLS, "--file-name", "all.csv")
    (output_dir / "notes.txt").write_text("keep")
    run_enrichment(tmp_path, CALLS[:1], "--file-name", "all.csv", "--distinct-agents")
    assert read_output(output_dir / "all.csv", "call_id", "total_number_of_agents") == [
        ("C1", "5")
    ]
    assert read_output(output_dir / "unassigned_calls", "call_id") == []
    assert (output_dir / "notes.txt").read_text() == "keep"

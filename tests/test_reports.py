"""Test reports against hand-calculated results for a small, single-morning dataset."""

from __future__ import annotations

from datetime import date

from ringdesk.plans.logs import Logs
from ringdesk.sources.csv_files import read_csv_inferred
from ringdesk.sources.schemas import CALL_LOG, get_string_columns
from tests.support import assert_rows_equal, at, parametrize_queries

DAY = date(2025, 9, 1)

EXPECTED = {
    "agent_shifts": [
        ("A", at("08:00"), at("12:00"), 3, 2, 12_600, 1, 1800),
        ("B", at("12:10"), at("13:00"), 1, 1, 3000, 0, 0),
    ],
    "station_coverage_gaps": [
        ("S1", at("10:00"), at("10:30"), 1800, 1),
        ("S1", at("12:00"), at("12:10"), 600, 0),
    ],
    "wait_by_queue_depth": [(1, 0, 3, 50.0, 120), (1, 1, 1, 90.0, 90)],
    "daily_busy_hour": [(1, DAY, at("08:15"), 2, 900 / 3600, 900 / 1080)],
    "session_workload": [
        ("A", "S1", at("08:00"), at("10:00"), 1, 600, at("09:00"), at("09:00"), 3600),
        ("A", "S2", at("08:30"), at("09:30"), 1, 300, at("09:01"), at("09:01"), 1860),
        ("A", "S1", at("10:30"), at("12:00"), 1, 120, at("11:59"), at("11:59"), 5340),
        ("B", "S1", at("12:10"), at("13:00"), 0, 0, None, None, 3000),
    ],
    "agent_daily_occupancy": [("A", DAY, 3, 720, 300, 12_600, 720 / 12_600)],
}


@parametrize_queries(*EXPECTED, on=["morning_data"])
def test_report_matches_expected_rows(result, name):
    assert_rows_equal(result, EXPECTED[name])


def test_infers_schema_of_exported_log(spark, mixed_data):
    export_path = Logs(spark, mixed_data).export("call_log")
    assert (
        dict(read_csv_inferred(spark, export_path, get_string_columns(CALL_LOG)).dtypes)
        == CALL_LOG
    )

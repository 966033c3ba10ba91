"""Tests for how often enrichment scans the calls and how it scales with open sessions."""

from __future__ import annotations

import pytest

from ringdesk.operators import intervals
from ringdesk.plans.logs import Logs
from ringdesk.processing.enrichment import enrich_calls
from tests.support import make_action, make_call, add_seconds, write_tables


def make_open_session_logs(spark, data_dir, num_days: int) -> Logs:
    """Build logs where each day adds twenty calls and one agent who never logs out."""
    logins = [
        make_action(f"A{day}", add_seconds(86_400 * day), "login")
        for day in range(num_days)
    ]
    calls = [
        make_call("c", add_seconds(86_400 * day + n))
        for day in range(num_days)
        for n in range(20)
    ]
    return Logs(spark, write_tables(data_dir, call_log=calls, agent_activity=logins))


@pytest.mark.parametrize("joins", ["spark", "salted"])
def test_scans_calls_twice_regardless_of_join_strategy(spark, tmp_path, request, joins):
    request.getfixturevalue(joins)
    logs = make_open_session_logs(spark, tmp_path, 3)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    calls_df = logs.calls.mapInArrow(count_rows, logs.calls.schema)
    assert len(enrich_calls(calls_df, logs.sessions, logs.known).collect()) == 20 * (
        1 + 2 + 3
    )
    assert rows_read.value == 2 * 60


def test_call_weighting_scales_linearly_with_days(spark, tmp_path, monkeypatch):
    captured_dfs = []
    original_list_by_slot = intervals._list_by_slot

    def spy_list_by_slot(*args):
        captured_dfs.append(original_list_by_slot(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(intervals, "_list_by_slot", spy_list_by_slot)
    for num_days in (50, 100):
        weighted_calls = (
            make_open_session_logs(spark, tmp_path / str(num_days), num_days)
            .weighed()
            .collect()
        )
        assert sorted(row.row_count for row in weighted_calls) == sorted(
            [*range(1, num_days + 1)] * 20
        )
    assert captured_dfs[1].count() <= 2.1 * captured_dfs[0].count()

"""Check agent occupancy results and shuffle volume for calls and sessions that span midnight."""

from __future__ import annotations

from ringdesk.plans import agents, sql
from tests.support import (
    make_action,
    assert_matches_sql,
    make_call,
    add_seconds,
    count_shuffled_rows,
    run_with_stage_metrics,
    write_tables,
)


def test_each_call_and_its_start_and_end_deltas_are_shuffled_once(spark, tmp_path):
    rows = [
        make_call(f"c{n}", add_seconds(450 * n), duration=100 + n % 7 * 175)
        for n in range(2000)
    ]
    rows += [make_call("long", add_seconds(80_000), duration=200_000), *rows[:10]]
    events = [(0, "login"), (300_000, "logout"), (302_000, "login")]
    activity = [
        make_action("A", add_seconds(offset), action) for offset, action in events
    ]
    data_dir = write_tables(tmp_path, call_log=rows, agent_activity=activity)
    result, stages = run_with_stage_metrics(
        spark, lambda: agents.agent_daily_occupancy(spark, data_dir)
    )
    assert_matches_sql(result, data_dir, sql.load_statement("agent_daily_occupancy"))
    assert count_shuffled_rows(stages) < 3.5 * len(rows)

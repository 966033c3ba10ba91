"""Tests for how the gap-filled hourly series partitions its calendar across tasks."""

from __future__ import annotations

from ringdesk.plans import sql, workload
from ringdesk.session import get_shuffle_partitions
from tests.support import (
    assert_matches_sql,
    make_call,
    add_seconds,
    run_with_stage_metrics,
    write_tables,
)


def test_generates_hourly_calendar_in_parallel_for_many_centres(spark, tmp_path):
    stations = [(f"S{i}", i // 2, None) for i in range(40)]
    data_dir = write_tables(
        tmp_path, call_log=[make_call("c", add_seconds(0))], stations=stations
    )
    result, stages = run_with_stage_metrics(
        spark, lambda: workload.centre_hourly_series(spark, data_dir)
    )
    assert_matches_sql(result, data_dir, sql.load_statement("centre_hourly_series"))
    large_shuffle_stages = [
        stage for stage in stages if stage.shuffleWriteRecords() >= result.num_rows
    ]
    assert min(
        large_shuffle_stages, key=lambda stage: stage.stageId()
    ).numTasks() >= get_shuffle_partitions(spark)

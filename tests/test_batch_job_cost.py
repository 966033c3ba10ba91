"""Tests for the main batch job's output size and the correctness of its compressed output."""

from __future__ import annotations

import gzip

import pytest

from ringdesk.functions.clock import EpochRule
from ringdesk.jobs.enrich import run_enrich_job
from ringdesk.plans import calls, sql
from ringdesk.plans.logs import Logs
from ringdesk.sources.schemas import PROCESSED_CALLS
from ringdesk.sources.tables import read_processed_calls
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_rows_equal,
    make_call,
    add_seconds,
    run_with_stage_metrics,
    write_tables,
)


def test_total_output_is_smaller_than_uncompressed_table(spark, tmp_path):
    call_rows = [make_call(f"c{i}", add_seconds(7 * i)) for i in range(10_000)]
    logins = [make_action("A", add_seconds(0), "login")]
    data_dir = write_tables(
        tmp_path / "data", call_log=call_rows, agent_activity=logins
    )
    output_dir = tmp_path / "out"
    result, stages = run_with_stage_metrics(
        spark, lambda: calls.enrich_calls_job(spark, data_dir, str(output_dir))
    )
    assert_matches_sql(result, data_dir, sql.load_statement("calls_enriched"))
    decompressed_parts = [
        gzip.decompress(file.read_bytes())
        for file in output_dir.glob("processed_calls/part-*")
    ]
    assert {part.splitlines()[0].decode() for part in decompressed_parts} == {
        ",".join(PROCESSED_CALLS)
    }
    assert sum(stage.outputBytes() for stage in stages) < 0.6 * sum(
        map(len, decompressed_parts)
    )


def test_gzip_rerun_with_different_utc_offset_overwrites_uncompressed_table(
    spark, morning_data, tmp_path
):
    logs = Logs(spark, morning_data, EpochRule(utc_offset_hours=-4))
    paths = logs.export("call_log"), logs.export("agent_activity"), str(tmp_path)
    run_enrich_job(spark, *paths)
    result = run_enrich_job(spark, *paths, rule=logs.rule, gzip=True)
    assert_rows_equal(
        read_processed_calls(spark, result.processed_path, "csv"), logs.processed()
    )


@pytest.mark.parametrize(
    "options", [{"file_name": "all.csv"}, {"output_format": "parquet"}]
)
def test_gzip_rejects_single_file_and_parquet_output(spark, tmp_path, options):
    with pytest.raises(ValueError):
        run_enrich_job(
            spark, "calls.csv", "activity.csv", str(tmp_path), gzip=True, **options
        )

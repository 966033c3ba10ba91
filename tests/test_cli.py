from __future__ import annotations

import pytest

from ringdesk.cli import main
from ringdesk.plans import sql
from ringdesk.plans.catalog import QUERIES
from ringdesk.streaming.activity import PRESENCE_TABLE
from tests.support import assert_matches_sql


def test_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_writes_output_to_directory_named_after_query(spark, odd_data, tmp_path):
    options = [f"--data={odd_data}", f"--output={tmp_path}", "--output-format=parquet"]
    main(["query", "calls_cleaned", *options])
    output_df = spark.read.parquet(str(tmp_path / "calls_cleaned"))
    assert_matches_sql(output_df, odd_data, sql.load_statement("calls_cleaned"))


def test_streaming_query_reads_single_file_table(store, odd_data):
    main(
        [
            "query",
            "stream_station_presence",
            f"--data={odd_data}",
            f"--store={store.folder}",
        ]
    )
    assert_matches_sql(
        PRESENCE_TABLE.read(store.reopen()),
        odd_data,
        sql.load_statement("station_presence"),
    )


def test_job_exits_with_error_if_store_is_not_backfilled(store):
    with pytest.raises(SystemExit, match="nothing has been backfilled"):
        main(["score-history", f"--store={store.folder}"])


def test_query_accepts_only_supported_parameters(spark, odd_data, tmp_path):
    options = [f"--data={odd_data}", f"--output={tmp_path}", "--output-format=parquet"]
    main(
        [
            "query",
            "centre_hourly_series",
            *options,
            "--period",
            "2024-02-28",
            "2024-02-29",
        ]
    )
    hours_df = spark.read.parquet(str(tmp_path / "centre_hourly_series")).select(
        "hour_start"
    )
    assert hours_df.filter("year(hour_start) = 2024").distinct().count() == 48
    with pytest.raises(SystemExit, match="no parameter cutoff"):
        main(["query", "calls_cleaned", *options, "--cutoff=2025-09-22"])

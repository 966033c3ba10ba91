"""Test every batch query that has a SQL equivalent against that reference statement."""

from __future__ import annotations

import pytest

from ringdesk.plans.catalog import QUERIES, STREAMS, load_query_statements
from tests.support import assert_matches_sql, parametrize_queries

STATEMENTS = load_query_statements()


@parametrize_queries(
    *(name for name in STATEMENTS if name not in STREAMS), on=["mixed_data"]
)
def test_query_matches_reference_sql(result, folder, name):
    assert_matches_sql(result, folder, STATEMENTS[name])


@parametrize_queries(*QUERIES, on=["empty_data"])
def test_query_on_empty_tables(result, folder, name):
    if name in STATEMENTS:
        assert_matches_sql(result, folder, STATEMENTS[name])
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize(
    "name",
    ["calls_enriched", "activity_valid_rows", "agent_centre_ranking", "calls_upsert"],
)
def test_query_matches_sql_with_salted_joins(spark, salted, odd_data, name):
    assert_matches_sql(QUERIES[name](spark, odd_data), odd_data, STATEMENTS[name])


@pytest.mark.parametrize("name", ["calls_single_agent", "session_workload"])
def test_query_matches_sql_with_dense_sessions(spark, crowded, mixed_data, name):
    assert_matches_sql(QUERIES[name](spark, mixed_data), mixed_data, STATEMENTS[name])


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_data, capsys):
    QUERIES["agent_stats"](spark, odd_data).explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    (read_schema,) = (line for line in lines if line.startswith("ReadSchema"))
    (pushed_filters,) = (line for line in lines if line.startswith("PushedFilters"))
    assert "latitude" not in read_schema
    assert "IsNotNull(pick_up_timestamp_unix)" in pushed_filters


def test_enrichment_broadcasts_small_session_table_without_shuffle(
    spark, odd_data, capsys
):
    QUERIES["calls_enriched"](spark, odd_data).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("name", ["station_time_percentiles", "peak_concurrent_calls"])
def test_bucketed_windows_scan_log_once(spark, odd_data, capsys, name):
    result = QUERIES[name](spark, odd_data)
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1

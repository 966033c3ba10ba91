from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ringdesk.operators import intervals, joins
from ringdesk.plans.catalog import QUERIES
from ringdesk.plans.logs import TABLES
from ringdesk.session import build_session
from ringdesk.sources.store import TableStore
from tests import odd_rows
from tests.support import (
    make_action,
    at,
    make_call,
    get_data_dir,
    read_table,
    write_tables,
)

SPARK_CONF = {
    # Use a time zone with daylight saving time to expose results that depend on the time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
    # `run_with_stage_metrics` needs every stage of a query; Spark retains only 1,000 by default.
    "spark.ui.retainedStages": "100000",
    # Test inputs are too small to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    return build_session("local[8]", SPARK_CONF)


@pytest.fixture
def salted(spark):
    """Simulate large, skewed data: disable auto-broadcast and salt keys with more than ten rows."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        joins.ROWS_PER_SALT_SETTING: "10",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def crowded(monkeypatch):
    """Lower the threshold so that three intervals for a key count as a dense group."""
    monkeypatch.setattr(intervals, "CROWD", 2)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """A data directory containing only the edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def mixed_data(tmp_path_factory):
    """The smallest sample dataset combined with the edge-case rows."""
    edge_cases = odd_rows.tables()
    tables = {
        name: read_table(get_data_dir("sf0.001"), name) + edge_cases[name]
        for name in TABLES
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def sample_data():
    """A sample dataset large enough to measure the accuracy of estimates and models."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def morning_data(tmp_path_factory):
    """Two agents, two stations and four calls, of which two overlap and one occurs during a break."""
    sessions = [
        ("A", "S1", "08:00", "10:00"),
        ("A", "S2", "08:30", "09:30"),
        ("A", "S1", "10:30", "12:00"),
        ("B", "S1", "12:10", "13:00"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("morning"),
        agent_activity=[
            make_action(agent, at(time), action_type, station)
            for agent, station, *times in sessions
            for action_type, time in zip(("login", "logout"), times)
        ],
        call_log=[
            make_call("first", at("09:00"), wait=120, duration=600),
            make_call("meanwhile", at("09:01"), "S2", wait=90, duration=300),
            make_call("in the break", at("10:15"), wait=10, duration=60),
            make_call("past the logout", at("11:59"), wait=20, duration=120),
        ],
        stations=[("S1", 1, "North"), ("S2", 1, "North")],
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def results(request, spark):
    """Run the queries of all selected `parametrize_queries` tests concurrently to use idle cores."""
    callspecs = (
        item.callspec for item in request.session.items if "result" in item.fixturenames
    )
    cases = sorted({(spec.params["name"], spec.params["data"]) for spec in callspecs})
    data_dirs = {data: request.getfixturevalue(data) for _, data in cases}

    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.fixture
def result(results, name, data):
    return results[name, data].result()


@pytest.fixture
def folder(request, data):
    return request.getfixturevalue(data)

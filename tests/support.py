"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from itertools import product

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ringdesk.plans import sql
from ringdesk.plans.logs import TABLES
from ringdesk.sources.schemas import Schema, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def parametrize_queries(*names: str, on: Iterable[str] = ("sample_data", "odd_data")):
    """Parametrize a test by query and data fixture, exposed through `result` and `folder`."""
    return pytest.mark.parametrize("name, data", list(product(names, on)))


def at(text: str) -> datetime:
    """Parse an ISO timestamp; a time-only value such as '10:00' defaults to 2025-09-01."""
    return datetime.fromisoformat(text if "-" in text else f"2025-09-01 {text}")


def add_seconds(seconds: int, start: str = "00:00") -> datetime:
    return at(start) + timedelta(seconds=seconds)


def to_epoch_seconds(local_time: datetime) -> float:
    """Convert a local time (UTC-5) to epoch seconds, as recorded by the telephone system."""
    return (
        local_time.replace(tzinfo=UTC) - datetime(1970, 1, 1, tzinfo=UTC)
    ).total_seconds() + 18_000


def make_call(
    call_id,
    pickup_time: datetime,
    station_id="S1",
    *,
    wait=5,
    duration=60,
    place=(15.0, -106.0),
):
    """Build a raw call log row."""
    end_time = (pickup_time + timedelta(seconds=duration)).isoformat(" ")
    return (
        call_id,
        to_epoch_seconds(pickup_time) - wait,
        to_epoch_seconds(pickup_time),
        end_time,
        *place,
        station_id,
    )


def make_action(agent_id, timestamp: datetime, action_type, station_id="S1"):
    """Build a raw activity log row."""
    return (agent_id, timestamp.isoformat(" "), action_type, station_id)


def make_arrow_table(rows: Iterable[tuple], schema: Schema) -> pa.Table:
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: Schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def write_tables(data_dir, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the directory; omitted tables are empty."""
    os.makedirs(data_dir, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[tuple]:
    """Read a table from the data directory as tuples, in file order."""
    return _to_tuples(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(TABLES[name]))
    )


def append_table_file(data_dir, name: str, rows: Iterable[tuple]) -> None:
    """Append one Parquet file to a table stored as a directory."""
    table_dir = f"{data_dir}/{name}.parquet"
    os.makedirs(table_dir, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLES[name]),
        f"{table_dir}/{len(os.listdir(table_dir))}.parquet",
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def run_named_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run one of the library's SQL statements in DuckDB and return a pandas DataFrame."""
    return run_sql(data_dir, sql.load_statement(name)).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, regardless of their source."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = _to_tuples(result)
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that column names, types and rows match the result of the SQL statement."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(data_dir, statement)
    schemas = [
        list(zip(table.column_names, table.schema.types))
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows_equal(actual_table, expected_table)


def run_with_stage_metrics(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> tuple[pa.Table, list]:
    """Run a query and return its result with the Spark metrics for each stage."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        result = query().toArrow()
    finally:
        sc.removeJobTag(job_tag)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def count_shuffled_rows(stages: Iterable) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    def null_safe_key(value):
        if value is None or value != value:
            return (value is None, True, 0)
        return (False, False, value)

    return [null_safe_key(value) for value in row]


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-13, abs_tol=1e-9)
    return got == wanted

"""Schema definitions for the input tables and the processed call table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps column names to SQL types, in column order.
Schema = Mapping[str, str]

CALL_LOG: Schema = {
    "call_id": "string",
    "ring_timestamp_unix": "double",
    "pick_up_timestamp_unix": "double",
    "call_end_timestamp": "string",
    "latitude": "double",
    "longitude": "double",
    "call_taker_station_id": "string",
}

AGENT_ACTIVITY: Schema = {
    "call_taker_id": "string",
    "action_timestamp": "string",
    "action_type": "string",
    "call_taker_station_id": "string",
}

CALL_UPDATES: Schema = {
    "update_id": "bigint",
    "received_at": "timestamp_ntz",
    **CALL_LOG,
}

LATE_ACTIVITY: Schema = {
    "record_id": "bigint",
    "received_at": "timestamp_ntz",
    **AGENT_ACTIVITY,
}

FILE_LINES: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

STATIONS: Schema = {
    "station_id": "string",
    "centre_id": "bigint",
    "region_name": "string",
}

CLEAN_CALLS: Schema = {
    **CALL_LOG,
    "ring_timestamp": "timestamp_ntz",
    "pickup_timestamp": "timestamp_ntz",
    "call_duration_seconds": "bigint",
    "wait_time_seconds": "bigint",
}

SESSIONS: Schema = {
    "agent_id": "string",
    "station_id": "string",
    "login_time": "timestamp_ntz",
    "logout_time": "timestamp_ntz",
}

PROCESSED_CALLS: Schema = {
    **CALL_LOG,
    "agent_id": "string",
    "ring_timestamp": "timestamp_ntz",
    "pickup_timestamp": "timestamp_ntz",
    "call_duration_seconds": "bigint",
    "total_number_of_agents": "bigint",
}

# Call column names shared across modules.
STATION_COL = "call_taker_station_id"
RING_EPOCH_COL = "ring_timestamp_unix"
PICKUP_EPOCH_COL = "pick_up_timestamp_unix"
CALL_END_COL = "call_end_timestamp"
RING_TIME_COL = "ring_timestamp"
PICKUP_TIME_COL = "pickup_timestamp"
DURATION_COL = "call_duration_seconds"
WAIT_TIME_COL = "wait_time_seconds"
AGENT_COUNT_COL = "total_number_of_agents"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def get_string_columns(schema: Schema) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in schema.items() if dtype == "string"]


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.select(*(F.col(name).cast(dtype) for name, dtype in schema.items()))

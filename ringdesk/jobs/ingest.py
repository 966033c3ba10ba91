"""Ingest raw CSV lines into typed tables and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.operators.joins import lookup
from ringdesk.processing.cleaning import raw_ring_time
from ringdesk.sources.csv_lines import parse_activity_lines, parse_call_lines
from ringdesk.sources.schemas import AGENT_ACTIVITY, CALL_LOG, FILE_LINES
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Table, TableStore

_LINEAGE_SCHEMA = {
    name: dtype for name, dtype in FILE_LINES.items() if name != "line_text"
}
_PARSED_ACTIVITY_SCHEMA = {**AGENT_ACTIVITY, "timestamp_parsed": "timestamp_ntz"}

CALLS = Table("calls", {**_LINEAGE_SCHEMA, **CALL_LOG}, filed_by=raw_ring_time)
BAD_CALL_LINES = Table("bad_call_lines", {**FILE_LINES, **CALL_LOG})
CALL_FILES = Table("call_files", {"file_name": "string"})

ACTIVITY = Table(
    "activity",
    {**_LINEAGE_SCHEMA, **_PARSED_ACTIVITY_SCHEMA},
    filed_by="timestamp_parsed",
)
BAD_ACTIVITY_LINES = Table(
    "bad_activity_lines", {**FILE_LINES, **_PARSED_ACTIVITY_SCHEMA, "status": "string"}
)
ACTIVITY_FILES = Table("activity_files", {"file_name": "string"})


def load_call_files(store: TableStore, lines: DataFrame) -> None:
    """Append whole files to `CALLS` and `BAD_CALL_LINES`, skipping any already loaded."""
    parsed = parse_call_lines(_exclude_loaded_files(store, CALL_FILES, lines))
    _append_parsed_rows(
        store, parsed, ~F.col("malformed"), CALLS, BAD_CALL_LINES, CALL_FILES
    )


def load_activity_files(store: TableStore, lines: DataFrame) -> None:
    """Append whole files to `ACTIVITY` and `BAD_ACTIVITY_LINES`, skipping any already loaded."""
    parsed = parse_activity_lines(_exclude_loaded_files(store, ACTIVITY_FILES, lines))
    _append_parsed_rows(
        store,
        parsed,
        F.col("status") == "ok",
        ACTIVITY,
        BAD_ACTIVITY_LINES,
        ACTIVITY_FILES,
    )


def _exclude_loaded_files(
    store: TableStore, files_table: Table, lines: DataFrame
) -> DataFrame:
    return lookup(lines, store.read(files_table), ["file_name"], "left_anti")


def _append_parsed_rows(
    store: TableStore,
    parsed: DataFrame,
    is_valid: Column,
    target_table: Table,
    quarantine_table: Table,
    files_table: Table,
) -> None:
    parsed = materialize(parsed)
    if not parsed.isEmpty():
        store.append(target_table, parsed.filter(is_valid))
        store.append(quarantine_table, parsed.filter(~is_valid))
        store.append(files_table, parsed.select("file_name").distinct())
        store.commit()

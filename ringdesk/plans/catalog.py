"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ringdesk.plans import (
    agents,
    calls,
    files,
    incremental,
    models,
    places,
    quality,
    sql,
    staffing,
    streams,
    workload,
)

QUERY_MODULES = (
    calls,
    files,
    quality,
    staffing,
    workload,
    agents,
    places,
    incremental,
    streams,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
STREAMS = [
    name for name, query in QUERIES.items() if query.__module__ == streams.__name__
]

# Jobs and streams reuse the SQL statement for their output table.
_STATEMENT_BY_QUERY = {
    "agent_performance_job": "agent_performance",
    "busy_hours_job": "busy_periods",
    "calls_upsert": "current_calls",
    "csv_roundtrip_inferred": "raw_calls",
    "csv_roundtrip_typed": "raw_calls",
    "enrich_calls_job": "calls_enriched",
    "enriched_backfill_resume": "processed_control_totals",
    "stream_agent_scoreboard": "agent_scoreboard",
    "stream_busy_spells": "busy_spells",
    "stream_call_corrections": "current_calls",
    "stream_call_intake": "distinct_clean_calls",
    "stream_call_session_match": "matched_calls",
    "stream_enrich_calls": "calls_enriched",
    "stream_hourly_load": "hourly_load",
    "stream_sessions": "sessions_built",
    "stream_slow_answer_alerts": "slow_answer_alerts",
    "stream_station_presence": "station_presence",
    "traffic_incremental_refresh": "station_hour_totals",
}


def load_query_statements() -> dict[str, str]:
    """Load the SQL statement for each query that has an exact SQL equivalent."""
    available = sql.list_statement_names()
    statement_names = {
        query: _STATEMENT_BY_QUERY.get(query, query) for query in QUERIES
    }
    return {
        query: sql.load_statement(name)
        for query, name in statement_names.items()
        if name in available
    }

"""Maintain a daily history of each agent's running totals and composite score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.analytics.agents import (
    AGENT_TOTALS,
    aggregate_agent_totals,
    add_agent_scores,
)
from ringdesk.functions.clock import to_local_date
from ringdesk.functions.scores import DEFAULT_WEIGHTS, Weights
from ringdesk.operators.rows import union_by_name
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import PICKUP_TIME_COL
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Table, TableStore

_DAILY_TOTAL_COLUMNS = {
    name: f"day_{name.removeprefix('total_')}" for name in AGENT_TOTALS
}
_CUMULATIVE_SCHEMA = {
    "total_calls": "bigint",
    "total_handle_time": "bigint",
    "avg_wait_time": "double",
    "composite_score": "double",
}

TOTALS = Table(
    "agent_totals",
    {"agent_id": "string", **dict.fromkeys(AGENT_TOTALS, "bigint")},
    ["agent_id"],
)
SCORE_HISTORY = Table(
    "score_history",
    {
        "agent_id": "string",
        "score_date": "date",
        **dict.fromkeys(_DAILY_TOTAL_COLUMNS.values(), "bigint"),
        **_CUMULATIVE_SCHEMA,
    },
    filed_by="score_date",
)


def extend_score_history(
    store: TableStore, processed: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> None:
    """Add the pickup dates in `processed` to the history. Each date must include all its rows.

    The run resumes from the stored totals without reading earlier partitions. Dates already in
    the history are restated, and the running totals of later dates are recomputed.
    """
    daily_totals = aggregate_agent_totals(
        processed.dropna(subset=PICKUP_TIME_COL),
        to_local_date(PICKUP_TIME_COL).alias("score_date"),
    )
    incoming_totals = materialize(daily_totals.withColumnsRenamed(_DAILY_TOTAL_COLUMNS))
    incoming_days = SCORE_HISTORY.days_of(incoming_totals)
    if not incoming_days:
        return
    days_to_rewrite = [
        day for day in store.days(SCORE_HISTORY) if day >= incoming_days[0]
    ]
    daily_cols = _DAILY_TOTAL_COLUMNS.values()
    negated_cols = [(-F.col(daily_col)).alias(daily_col) for daily_col in daily_cols]
    # Rows with a null date sum to the opening totals before the first day of this run.
    entries = union_by_name(
        store.read(TOTALS).withColumnsRenamed(_DAILY_TOTAL_COLUMNS),
        store.read(SCORE_HISTORY, days_to_rewrite).select("agent_id", *negated_cols),
        store.read(SCORE_HISTORY, set(days_to_rewrite) - set(incoming_days)).select(
            *incoming_totals.columns
        ),
        incoming_totals,
    )
    cumulative_window = Window.partitionBy("agent_id").orderBy("score_date")
    running_totals = (
        entries.groupBy("agent_id", "score_date")
        .agg(*(F.sum(daily_col).alias(daily_col) for daily_col in daily_cols))
        .withColumns(
            {
                total_col: F.sum(daily_col).over(cumulative_window)
                for total_col, daily_col in _DAILY_TOTAL_COLUMNS.items()
            }
        )
    )
    totals = entries.groupBy("agent_id").agg(
        *(
            F.sum(daily_col).alias(total_col)
            for total_col, daily_col in _DAILY_TOTAL_COLUMNS.items()
        )
    )
    history = add_agent_scores(running_totals.dropna(subset="score_date"), weights)
    run_concurrently(
        store.spark,
        lambda: store.replace(SCORE_HISTORY, history, days_to_rewrite),
        lambda: store.replace(TOTALS, totals),
    )
    store.commit()


def read_cumulative_scores(store: TableStore) -> DataFrame:
    """Return the daily call count, cumulative totals and score per agent and date with calls."""
    return store.read(SCORE_HISTORY).select(
        "agent_id", "score_date", "day_calls", *_CUMULATIVE_SCHEMA
    )

"""Formulas for load and agent productivity. Division by zero returns null."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringdesk.functions.clock import HOUR


class Weights(NamedTuple):
    """Composite score weights for throughput, inverse handle time and inverse wait time."""

    throughput: float | Column = 0.5
    handling: float | Column = 0.3
    waiting: float | Column = 0.2


DEFAULT_WEIGHTS = Weights()


def erlangs_per_agent(period_seconds: int) -> Column:
    """Compute arrival rate * mean handle time / mean agent count. Above 1, queues build up."""
    offered_load = F.col("call_count") / period_seconds * F.col("avg_handle_time")
    return F.try_divide(offered_load, F.col("avg_agents"))


def productivity_measures() -> dict[str, Column]:
    """Derive productivity measures from `total_calls`, `total_handle_time` and `avg_wait_time`."""
    call_count, handle_seconds, avg_wait_seconds = map(
        F.col, ("total_calls", "total_handle_time", "avg_wait_time")
    )
    handle_hours = handle_seconds / HOUR
    wait_factor = 1 + avg_wait_seconds / HOUR
    calls_per_hour = F.try_divide(call_count, handle_hours)
    return {
        "total_handle_time_hr": handle_hours,
        "avg_wait_time_hr": avg_wait_seconds / HOUR,
        "productivity_index": F.try_divide(
            F.try_divide(call_count, handle_seconds), 1 + avg_wait_seconds
        ),
        "calls_per_hour": calls_per_hour,
        "absolute_productivity": F.try_divide(calls_per_hour, wait_factor),
        "inv_handle_time": F.try_divide(F.lit(1), handle_hours),
        "inv_wait_time": F.try_divide(F.lit(1), wait_factor),
    }


def composite_score(weights: Weights = DEFAULT_WEIGHTS) -> Column:
    """Compute the weighted sum of three of the `productivity_measures`."""
    measure_cols = ("calls_per_hour", "inv_handle_time", "inv_wait_time")
    return sum(weight * F.col(name) for weight, name in zip(weights, measure_cols))

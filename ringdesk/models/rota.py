"""Planning a repeating weekly rota with the fewest shifts."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import DAY, HOUR, WEEK, to_local_date

HOURS_PER_DAY = DAY // HOUR
HOURS_PER_WEEK = WEEK // HOUR

ROTA_SCHEMA = """centre_id bigint, iso_weekday int, clock_hour int, required_agents bigint,
    shifts_starting bigint, planned_agents bigint, weekly_shifts bigint"""


def build_weekly_rota(requirements: DataFrame, shift_hours: int = 6) -> DataFrame:
    """Return the shift starts and planned agents for each centre and hour of the week.

    `requirements` has `required_agents` by `centre_id` and `hour_start`. The rota covers the peak
    historical demand in each hour of the week, and late Sunday shifts wrap around to Monday. Spark
    aggregates the history to 168 values per centre, and each centre is then solved exactly.

    For a fixed shift count, coverage and non-negative starts are difference constraints on the
    cumulative starts, so a rota is feasible if constraint relaxation converges (Bartholdi, Orlin
    and Ratliff, 1980). Binary search finds the minimum feasible shift count.
    """
    if not 1 <= shift_hours <= HOURS_PER_WEEK:
        raise ValueError("a shift must last between an hour and a week")

    def solve_shift_starts(num_shifts: int, required: list[int]) -> np.ndarray | None:
        """Return the hourly shift starts for a rota of `num_shifts`, or None if infeasible."""
        cumulative_starts = [0] * HOURS_PER_WEEK

        def cumulative_at(hour: int) -> int:
            return cumulative_starts[hour] - num_shifts * (hour < 0)

        # An acyclic path in the constraint graph wraps around the week at most `shift_hours` times.
        for _ in range(shift_hours + 2):
            previous = cumulative_starts.copy()
            for hour, demand in enumerate(required):
                coverage_bound = cumulative_at(hour - shift_hours) + demand
                cumulative_starts[hour] = max(
                    cumulative_starts[hour], cumulative_at(hour - 1), coverage_bound
                )
            if cumulative_starts == previous:
                return np.diff(cumulative_starts, prepend=cumulative_at(-1))
        return None

    def build_centre_rota(peaks: pd.DataFrame) -> pd.DataFrame:
        hours = np.arange(HOURS_PER_WEEK)
        required = peaks.set_index("hour")["peak"].reindex(hours, fill_value=0).tolist()
        candidates = range(sum(required) + 1)
        num_shifts = bisect_left(
            candidates, True, key=lambda n: solve_shift_starts(n, required) is not None
        )
        starts = solve_shift_starts(num_shifts, required)
        return pd.DataFrame(
            {
                "centre_id": peaks["centre_id"].iloc[0],
                "iso_weekday": hours // HOURS_PER_DAY + 1,
                "clock_hour": hours % HOURS_PER_DAY,
                "required_agents": required,
                "shifts_starting": starts,
                "planned_agents": sum(
                    np.roll(starts, lag) for lag in range(shift_hours)
                ),
                "weekly_shifts": num_shifts,
            }
        )

    hour_of_week = F.weekday(to_local_date("hour_start")) * HOURS_PER_DAY + F.hour(
        "hour_start"
    )
    return (
        requirements.groupBy("centre_id", hour_of_week.alias("hour"))
        .agg(F.max("required_agents").alias("peak"))
        .groupBy("centre_id")
        .applyInPandas(build_centre_rota, ROTA_SCHEMA)
    )

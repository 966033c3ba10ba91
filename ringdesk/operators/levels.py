"""Count concurrent intervals with a sweep line instead of a range join.

An interval is a delta of +1 at its start and -1 at its end. The concurrency level at a timestamp
is the running sum of the deltas, so the cost is that of a sort however many intervals overlap.
DataFrames of deltas have the columns `time` and `step`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.clock import DAY, time_bucket, time_bucket_start, to_seconds
from ringdesk.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    zero_if_null,
)
from ringdesk.operators.rows import repartition_by_keys, union_by_name
from ringdesk.operators.running import RunningAggregate, with_running_aggregates


def interval_deltas(
    intervals: DataFrame, keys: Sequence[str], start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Emit a +1 delta at each interval start and a -1 delta at each non-null end."""
    start_delta = F.struct(*alias_columns(time=as_column(start), step=F.lit(1)))
    end_delta = F.struct(*alias_columns(time=as_column(end), step=F.lit(-1)))
    return intervals.select(*keys, F.inline(F.array(start_delta, end_delta))).filter(
        F.col("time").isNotNull()
    )


def sweep_deltas(
    deltas: DataFrame, keys: Sequence[str], *extras: Column, slice_seconds: int = DAY
) -> DataFrame:
    """Return the net `step`, the resulting `level` and any `extras` aggregates per key and time."""
    net_deltas = deltas.groupBy(*keys, "time").agg(
        zero_if_null(F.sum("step")).alias("step"), *extras
    )
    slices = time_bucket("time", slice_seconds)
    return with_running_aggregates(
        net_deltas, keys, "time", slices, level=RunningAggregate(F.sum, "step")
    )


def threshold_crossing(
    threshold: int, level: str = "level", step: str = "step"
) -> Column:
    """Return +1 if a `sweep_deltas` level rises to `threshold`, -1 if it falls below it, else 0."""
    after = F.col(level)
    before = F.col(level) - F.col(step)
    return (after >= threshold).cast("int") - (before >= threshold).cast("int")


def levels_at(
    points: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Return the level, as `output_col`, at each distinct non-null key and time in `points`."""
    probes = points.select(
        *keys, F.col(time_col).alias("time"), F.lit(True).alias("_asked")
    ).dropna()
    levels = sweep_deltas(
        union_by_name(deltas, probes), keys, F.max("_asked").alias("_asked")
    )
    return levels.filter("_asked").select(
        *keys, F.col("time").alias(time_col), F.col("level").alias(output_col)
    )


def levels_by_second(
    deltas: DataFrame, slots: DataFrame, slot_seconds: int
) -> DataFrame:
    """Return an array of per-second `levels` for each `slot` of length `slot_seconds`."""
    slot_starts = slots.select(
        time_bucket_start("slot", slot_seconds).alias("time"),
        F.lit(True).alias("_asked"),
    )
    offset = F.pmod(to_seconds("time"), F.lit(slot_seconds)).cast("int")
    change = F.struct(*alias_columns(second=offset, level=F.col("level").cast("int")))

    def forward_fill(change: Column, index: Column) -> Column:
        next_offset = F.coalesce(
            F.get("changes", index + 1).second, F.lit(slot_seconds)
        )
        return F.array_repeat(change.level, next_offset - change.second)

    return (
        sweep_deltas(
            union_by_name(deltas, slot_starts), [], F.max("_asked").alias("_asked")
        )
        .groupBy(time_bucket("time", slot_seconds).alias("slot"))
        .agg(
            *alias_columns(
                changes=F.sort_array(F.collect_list(change)), _asked=F.max("_asked")
            )
        )
        .filter("_asked")
        .select("slot", F.flatten(F.transform("changes", forward_fill)).alias("levels"))
    )


def daily_level_histograms(
    df: DataFrame,
    keys: Sequence[str],
    slot_seconds: int,
    *extras: Column,
    **delta_cols: ColumnOrName,
) -> DataFrame:
    """Sum interval time per key and `slot` of length `slot_seconds` in which `df` has a `time`.

    Each keyword maps an output column to its deltas. A slot's opening level counts for the whole
    slot, and each of its deltas for the time remaining after it, so long intervals are never
    split. The window processes one row per key and slot, so use hourly or daily slots.
    """
    remaining_seconds = slot_seconds - F.pmod(to_seconds("time"), F.lit(slot_seconds))
    slots = df.groupBy(*keys, time_bucket("time", slot_seconds).alias("slot")).agg(
        *(F.sum(delta).alias(f"_net_{name}") for name, delta in delta_cols.items()),
        *(
            F.sum(as_column(delta) * remaining_seconds).alias(name)
            for name, delta in delta_cols.items()
        ),
        *extras,
    )
    prior_slots = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_levels = {
        name: zero_if_null(F.sum(f"_net_{name}").over(prior_slots))
        for name in delta_cols
    }
    totals = {
        name: zero_if_null(name) + slot_seconds * level
        for name, level in opening_levels.items()
    }
    return slots.withColumns(totals).drop(*(f"_net_{name}" for name in delta_cols))


def daily_levels(
    df: DataFrame, keys: Sequence[str], delta_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Compute the time spent at each level per key and non-empty `day`, for `seconds_at_least`.

    `delta_cols` names the delta columns, and each keyword counts the rows that meet its condition.
    The rows are shuffled once, and each day's running sum starts at level 0. Only the daily
    summaries are then windowed by key, to compute each day's opening levels.
    """

    def sum_columns(*names: str) -> list[Column]:
        return [zero_if_null(F.sum(name)).alias(name) for name in names]

    day_keys = [*keys, "day"]
    second_of_day = F.pmod(to_seconds("time"), F.lit(DAY)).cast("int")
    bucketed = df.withColumns(
        {"day": time_bucket("time", DAY), "_second": second_of_day}
    )
    day_window = Window.partitionBy(*day_keys).orderBy("_second")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    levels = {
        f"_level_{name}": zero_if_null(F.sum(name).over(running_window))
        for name in delta_cols
    }
    duration = F.lead("_second", 1, DAY).over(day_window) - F.col("_second")
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_keys(bucketed, *day_keys)
        .withColumns({**levels, "_seconds": duration})
        .groupBy(*day_keys, *levels)
        .agg(
            *sum_columns(*delta_cols, "_seconds"),
            *(F.count_if(conditions[name]).alias(name) for name in conditions),
        )
        .groupBy(*day_keys)
        .agg(
            *sum_columns(*delta_cols, *conditions),
            (DAY - F.sum("_seconds")).alias("_opening_seconds"),
            F.collect_list(F.struct(*levels, "_seconds")).alias("_spent"),
        )
        .withColumns(
            {
                f"_opening_{name}": zero_if_null(F.sum(name).over(prior_days))
                for name in delta_cols
            }
        )
    )


def seconds_at_least(step: str, threshold: int) -> Column:
    """Return the seconds in a `daily_levels` row with the level of `step` at least `threshold`."""
    relative_threshold = threshold - F.col(f"_opening_{step}")
    matching = F.filter(
        "_spent", lambda entry: entry[f"_level_{step}"] >= relative_threshold
    )
    opening_seconds = F.when(
        relative_threshold <= 0, F.col("_opening_seconds")
    ).otherwise(0)
    return F.aggregate(
        matching, opening_seconds, lambda acc, entry: acc + entry["_seconds"]
    )

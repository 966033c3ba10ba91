"""Point-in-interval joins and interval merging.

Intervals are half-open: [start, end). A null end means that the interval is open-ended.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    HOUR,
    from_seconds,
    seconds_between,
    time_bucket,
    to_seconds,
)
from ringdesk.functions.columns import ColumnOrName, as_column, false_if_null
from ringdesk.operators.joins import ROW_COUNT, lookup
from ringdesk.operators.running import RunningAggregate, with_running_aggregates
from ringdesk.session import run_concurrently
from ringdesk.sources.scratch import materialize, get_materialised_bytes

# About one work shift: narrower slots replicate each session more, wider ones add comparisons.
SLOT_SECONDS = 6 * HOUR
SLOTS_PER_DAY = DAY // SLOT_SECONDS
# Intervals spanning up to this many slots are exploded to every slot without checking for points.
SHORT_INTERVAL_SLOTS = 7 * SLOTS_PER_DAY
# Longer intervals are joined to the slots that have points, in coarse buckets of this many slots.
SLOTS_PER_COARSE_BUCKET = 16 * SLOTS_PER_DAY
# A (key, day) group with more intervals than this is considered dense.
CROWD = 256

BLOCK_COLUMNS = ("block_start", "block_end")
# The largest block ends after the year 9999, so its end is a sentinel for open-ended intervals.
BLOCK_SIZES = [2**bits for bits in range(39)]


def covers(start: str, end: str, at: ColumnOrName) -> Column:
    """Return whether the interval contains the timestamp `at`."""
    at = as_column(at)
    return (F.col(start) <= at) & (F.col(end).isNull() | (at < F.col(end)))


def profile_points(points: DataFrame, key: str, at: str, *extras: Column) -> DataFrame:
    """Count the points and compute any `extras` aggregates per key and non-empty `_slot`."""
    by_slot = points.groupBy(key, time_bucket(at, SLOT_SECONDS).alias("_slot"))
    return materialize(by_slot.agg(F.count("*").alias(ROW_COUNT), *extras))


def join_covering(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Range join each point to the intervals that share its key and contain it.

    The join is on key and time slot, so a point is compared only with nearby intervals and a hot
    key is spread over many tasks. Where a key has a dense group of short intervals, its slots are
    split into sub-slots of the mean interval length. That at most doubles the exploded interval
    rows, and keeps the number of comparisons proportional to the number of matches.

    The points are scanned once for the join, and once beforehand if `profile` is not given.
    """
    if profile is None:
        profile, intervals = run_concurrently(
            points.sparkSession,
            partial(profile_points, points, key, at),
            partial(materialize, intervals),
        )
    exploded = materialize(_list_by_slot(profile, intervals, key, start, end))
    points = points.withColumn("_slot", time_bucket(at, SLOT_SECONDS))
    join_keys = [key, "_slot"]

    first_second = F.greatest(to_seconds(start), F.col("_slot") * SLOT_SECONDS)
    last_second = F.least(to_seconds(end), (F.col("_slot") + 1) * SLOT_SECONDS - 1)
    day = F.floor(F.col("_slot") / SLOTS_PER_DAY).alias("_day")
    subslot_widths = materialize(
        exploded.groupBy(key, day)
        .agg(
            F.when(
                F.count("*") > CROWD, F.ceil(F.avg(last_second - first_second + 1))
            ).alias("_width")
        )
        .filter(F.col("_width") < SLOT_SECONDS / 4)
    )

    def to_subslot(second: Column) -> Column:
        return F.floor(second / F.coalesce("_width", F.lit(SLOT_SECONDS)))

    def with_subslots(df: DataFrame, subslots: Column) -> DataFrame:
        with_widths = lookup(df.select("*", day), subslot_widths, [key, "_day"])
        return with_widths.select(*df.columns, subslots.alias("_part"))

    if get_materialised_bytes(subslot_widths):
        points = with_subslots(points, to_subslot(to_seconds(at)))
        exploded = with_subslots(
            exploded,
            F.explode(F.sequence(to_subslot(first_second), to_subslot(last_second))),
        )
        join_keys.append("_part")
    joined = lookup(
        points, exploded, join_keys, how, where=covers(start, end, at), profile=profile
    )
    return joined.drop("_slot", "_part")


def split_into_blocks(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Split intervals into blocks (`BLOCK_COLUMNS`) so few distinct blocks cover any timestamp.

    Returns one row per interval and block. Dense groups of overlapping intervals are split on
    power-of-two boundaries, as in a segment tree, so that they share blocks. Any other interval is
    a single block. Aggregating points or intervals per block then avoids joining every point to
    every interval that contains it.
    """
    # All intervals of a key that last longer than a day form one group.
    day = F.when(seconds_between(start, end) <= DAY, time_bucket(start, DAY))
    grouped = intervals.withColumn("_crowd", F.struct(key, day.alias("day")))
    group_sizes = grouped.groupBy("_crowd").agg(F.count("*").alias("_members"))
    flagged = lookup(grouped, group_sizes.filter(F.col("_members") > CROWD), ["_crowd"])

    size, index = F.col("_size"), F.col("_number")
    effective_end = F.coalesce(end, from_seconds(F.lit(BLOCK_SIZES[-1])))
    first = F.ceil(to_seconds(start) / size)
    stop = F.floor(to_seconds(effective_end) / size)
    # At each size, keep only an unpaired block at either end; the rest merge into larger blocks.
    unpaired = F.array(F.when(first % 2 != 0, first), F.when(stop % 2 != 0, stop - 1))
    dense_blocks = (
        flagged.dropna(subset="_members")
        .withColumn("_size", F.explode(F.lit(BLOCK_SIZES)))
        .filter(first < stop)
        .withColumn("_number", F.explode(unpaired))
        .dropna(subset="_number")
        .select(
            *intervals.columns,
            from_seconds(index * size),
            from_seconds((index + 1) * size),
        )
    )
    unsplit = flagged.filter(F.isnull("_members")).select(
        *intervals.columns, start, effective_end
    )
    return dense_blocks.toDF(*intervals.columns, *BLOCK_COLUMNS).union(unsplit)


def with_islands(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    max_gap: int,
    slice_seconds: int = DAY,
) -> DataFrame:
    """Group intervals at most `max_gap` seconds apart into islands (gaps and islands).

    Intervals must have a non-null end and be unique per key and start. Adds `island_start`, the
    earliest start in the row's island, and `gap_seconds`, the time since the latest end among its
    preceding rows: negative for an overlap, null in the island's first row.
    """
    slices = time_bucket(start, slice_seconds)
    latest_end = RunningAggregate(F.max, end, exclusive=True)
    with_prior_end = with_running_aggregates(
        intervals, [key], start, slices, _end=latest_end
    )
    gap = seconds_between("_end", start)
    with_gaps = with_prior_end.withColumn(
        "gap_seconds", F.when(gap <= max_gap, gap)
    ).drop("_end")
    new_start = F.when(F.col("gap_seconds").isNull(), F.col(start))
    return with_running_aggregates(
        with_gaps, [key], start, slices, island_start=RunningAggregate(F.max, new_start)
    )


def _list_by_slot(
    profile: DataFrame, intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Explode each interval to one row per `_slot` in which it could contain a point.

    Open-ended and very long intervals are exploded only to the slots in which their key has
    points, so an outlier year in either input adds no cost. That join uses coarse time buckets,
    which spreads a key with many intervals and slots over many tasks.
    """
    spans = intervals.filter(F.col(key).isNotNull()).withColumns(
        {
            "_first": time_bucket(start, SLOT_SECONDS),
            "_last": time_bucket(end, SLOT_SECONDS),
        }
    )

    def overlaps(first_slot: Column, last_slot: Column) -> Column:
        return (F.col("_first") <= last_slot) & (
            F.isnull("_last") | (first_slot <= F.col("_last"))
        )

    slot = F.col("_slot")
    bucket_start = F.col("_era") * SLOTS_PER_COARSE_BUCKET
    slots = profile.select(
        key, slot, F.floor(slot / SLOTS_PER_COARSE_BUCKET).alias("_era")
    ).dropna()
    coarse_buckets = slots.groupBy(key).agg(F.collect_set("_era").alias("_eras"))
    is_short = false_if_null(F.col("_last") - F.col("_first") < SHORT_INTERVAL_SLOTS)
    long_intervals = (
        spans.filter(~is_short)
        .join(coarse_buckets.hint("merge"), key)
        .select(*spans.columns, F.explode("_eras").alias("_era"))
        .filter(overlaps(bucket_start, bucket_start + SLOTS_PER_COARSE_BUCKET - 1))
        .join(slots.hint("merge"), [key, "_era"])
        .filter(overlaps(slot, slot))
    )
    return (
        spans.filter(is_short & (F.col("_first") <= F.col("_last")))
        .select(
            *intervals.columns, F.explode(F.sequence("_first", "_last")).alias("_slot")
        )
        .union(long_intervals.select(*intervals.columns, slot))
    )

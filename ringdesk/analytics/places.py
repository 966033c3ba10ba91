"""Geospatial call analytics: hotspots, repeat callers, retries and incidents.

`timed_log` is the full call log, including unanswered calls, with `with_call_times` applied.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.clock import DAY, from_seconds, to_seconds
from ringdesk.functions.columns import is_finite, alias_columns, zero_if_null
from ringdesk.functions.geo import has_location, position, great_circle_distance_metres
from ringdesk.operators.joins import lookup
from ringdesk.operators.nearest import find_nearest_sites
from ringdesk.operators.proximity import find_first_follower, with_clusters
from ringdesk.operators.rows import union_by_name
from ringdesk.sources.schemas import PICKUP_EPOCH_COL, RING_TIME_COL
from ringdesk.sources.scratch import materialize_table

LOCATION_COLUMNS = ["latitude", "longitude"]
# Pre-merge sketches into this many groups, so no single task merges one sketch per input partition.
SKETCH_GROUPS = 256
# Distances that differ by no more than this are treated as ties.
TIE_TOLERANCE_METRES = 0.01


def build_hotspot_grid(call_log: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count calls per grid cell and its 3 x 3 neighbourhood, and flag local maxima."""
    y, x = (
        F.floor(F.col(name) * cells_per_degree).cast("int") for name in LOCATION_COLUMNS
    )
    cell_counts = (
        call_log.filter(has_location())
        .groupBy(*alias_columns(y=y, x=x))
        .agg(
            *alias_columns(
                calls=F.count("*"), unanswered=F.count_if(F.isnull(PICKUP_EPOCH_COL))
            )
        )
    )
    is_same_cell = (F.col("dy") == 0) & (F.col("dx") == 0)
    cell_calls = F.max(F.when(is_same_cell, F.col("calls")))
    max_neighbour_calls = zero_if_null(F.max(F.when(~is_same_cell, F.col("calls"))))
    return (
        cell_counts.withColumn("dy", F.explode(F.lit([-1, 0, 1])))
        .withColumn("dx", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            *alias_columns(
                cell_y=F.col("y") + F.col("dy"), cell_x=F.col("x") + F.col("dx")
            )
        )
        .agg(
            *alias_columns(
                calls=cell_calls,
                unanswered=F.max(F.when(is_same_cell, F.col("unanswered"))),
            ),
            *alias_columns(
                area_calls=F.sum("calls"), is_peak=cell_calls > max_neighbour_calls
            ),
        )
        .dropna(subset="calls")
    )


def find_repeat_callers(timed_log: DataFrame, min_calls: int = 3) -> DataFrame:
    """Find locations with at least `min_calls` calls in any rolling 24-hour window.

    Each call emits a ring event and an expiry event 24 hours later. The rolling count at a ring is
    the day's rings so far plus its remaining expiries, so the window can be partitioned by day.
    """
    ring_events = (
        _filter_geolocated_calls(timed_log)
        .select(*LOCATION_COLUMNS, "second")
        .distinct()
    )
    events = ring_events.select(
        *LOCATION_COLUMNS, "second", F.explode(F.lit([0, DAY])).alias("age")
    ).select(
        *LOCATION_COLUMNS,
        *alias_columns(second=F.col("second") + F.col("age"), rings=F.col("age") == 0),
    )
    day_window = Window.partitionBy(*LOCATION_COLUMNS, "day")
    running_delta = F.sum(F.when(F.col("rings"), 1).otherwise(-1)).over(
        day_window.orderBy("second")
    )
    daily_stats = (
        events.withColumn("day", F.floor(F.col("second") / DAY))
        .withColumn(
            "recent", running_delta + F.count_if(~F.col("rings")).over(day_window)
        )
        .filter("rings")
        .groupBy(*LOCATION_COLUMNS, "day")
        .agg(
            *alias_columns(
                calls=F.count("*"),
                peak=F.min(F.struct(-F.col("recent"), "second", "recent")),
            )
        )
    )
    peak = F.min("peak")
    return (
        daily_stats.groupBy(*LOCATION_COLUMNS)
        .agg(
            *alias_columns(calls=F.sum("calls"), active_days=F.count("*")),
            *alias_columns(
                most_in_24h=peak.recent, reached_at=from_seconds(peak.second)
            ),
        )
        .filter(F.col("most_in_24h") >= min_calls)
    )


def find_call_retries(
    timed_log: DataFrame, radius_metres: float = 100, max_delay_seconds: int = 600
) -> DataFrame:
    """Match each unanswered call to the next answered call within the given radius and delay."""
    calls = _filter_geolocated_calls(timed_log).dropna(subset="call_id")
    unanswered = calls.filter(F.isnull(PICKUP_EPOCH_COL))
    join_keys = [*LOCATION_COLUMNS, "second"]
    events = unanswered.select(*join_keys).distinct().withColumns(position())
    answered = calls.filter(F.col(PICKUP_EPOCH_COL).isNotNull()).select(
        "second", *alias_columns(retry_call_id=F.col("call_id"), **position())
    )
    retries = find_first_follower(
        events, answered, "retry_call_id", radius_metres, max_delay_seconds
    )
    return lookup(unanswered, retries, join_keys).select(
        "call_id",
        RING_TIME_COL,
        *LOCATION_COLUMNS,
        "retry_call_id",
        F.col("delay").alias("retry_after_seconds"),
    )


def find_nearest_serving_centres(
    timed_log: DataFrame, centre_calls: DataFrame
) -> DataFrame:
    """Assign each geolocated unanswered call to the centre of the nearest served location.

    A centre serves a location if it took all `centre_calls` from there. Distance ties go to the
    lowest `centre_id`. `centre_id` and `distance_metres` are null if no location is served.
    """
    served_locations = (
        centre_calls.filter(has_location())
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            *alias_columns(centre_id=F.min("centre_id"), last_centre=F.max("centre_id"))
        )
        .filter(F.col("centre_id") == F.col("last_centre"))
        .withColumns(position())
    )
    unanswered = timed_log.filter(has_location() & F.isnull(PICKUP_EPOCH_COL))
    points = unanswered.select(*LOCATION_COLUMNS).distinct().withColumns(position())
    distance = great_circle_distance_metres("point", "site")
    nearest_centres = (
        find_nearest_sites(points, served_locations, "centre_id", TIE_TOLERANCE_METRES)
        .withColumn(
            "distance_metres", F.min(distance).over(Window.partitionBy("point"))
        )
        .filter(distance <= F.col("distance_metres") + TIE_TOLERANCE_METRES)
        .groupBy("point", "distance_metres")
        .agg(F.min("site.centre_id").alias("centre_id"))
        .select(
            *(f"point.{name}" for name in LOCATION_COLUMNS),
            "centre_id",
            "distance_metres",
        )
    )
    return lookup(
        unanswered.select("call_id", RING_TIME_COL, *LOCATION_COLUMNS),
        nearest_centres,
        LOCATION_COLUMNS,
    )


def cluster_calls_into_incidents(
    timed_log: DataFrame, radius_metres: float = 200, max_gap_seconds: int = 300
) -> DataFrame:
    """Assign each call id to an incident: a connected component of calls close in space and time."""
    earliest_records = materialize_table(
        _filter_geolocated_calls(timed_log)
        .dropna(subset="call_id")
        .groupBy("call_id")
        .agg(F.min(F.struct("second", *LOCATION_COLUMNS)).alias("first"))
        .select("call_id", "first.*")
    )
    clustered = with_clusters(
        earliest_records.withColumns(position()), radius_metres, max_gap_seconds
    )
    calls = materialize_table(clustered.select("call_id", "second", "cluster"))
    cluster_members = calls.dropna(subset="cluster")
    cluster_stats = cluster_members.groupBy("cluster").agg(
        *alias_columns(
            first_id=F.min("call_id"), calls=F.count("*"), start=F.min("second")
        )
    )
    return union_by_name(
        lookup(cluster_members, cluster_stats, ["cluster"]),
        calls.filter(F.isnull("cluster")),
    ).select(
        "call_id",
        F.coalesce("first_id", "call_id").alias("incident_id"),
        F.coalesce("calls", F.lit(1)).alias("incident_calls"),
        from_seconds(F.coalesce("start", "second")).alias("incident_start"),
    )


def find_frequent_locations(
    call_log: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find coordinates with at least `min_share` of geolocated rows, in one pass and fixed memory.

    The frequent-items sketch overestimates a count by at most `max_error` of all rows and never
    underestimates it, so there are no false negatives.
    """
    if not 0 < max_error < min_share / 2:
        raise ValueError("the error must be positive and below half the share")
    max_tracked = math.ceil(3 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    # Adding 0.0 normalises -0.0 to 0.0; doubles round-trip through strings without loss.
    location_key = F.concat_ws(
        " ", *((F.col(name) + 0.0).cast("string") for name in LOCATION_COLUMNS)
    )
    sketches = (
        call_log.filter(is_finite("latitude") & is_finite("longitude"))
        .select(
            *alias_columns(
                place=location_key, group=F.spark_partition_id() % SKETCH_GROUPS
            )
        )
        .groupBy("group")
        .agg(
            *alias_columns(
                sketch=F.expr(f"approx_top_k_accumulate(place, {max_tracked})"),
                n=F.count("*"),
            )
        )
    )
    top_locations = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    coordinates = F.split("item", " ").cast("array<double>")
    return (
        sketches.groupBy(F.lit(True))
        .agg(*alias_columns(top=top_locations, total_calls=F.sum("n")))
        .select(F.inline("top"), "total_calls")
        .filter(F.col("count") / F.col("total_calls") >= min_share)
        .select(
            *alias_columns(latitude=coordinates[0], longitude=coordinates[1]),
            F.col("count").alias("estimated_calls"),
            "total_calls",
        )
    )


def _filter_geolocated_calls(timed_log: DataFrame) -> DataFrame:
    geolocated = timed_log.filter(has_location() & F.col(RING_TIME_COL).isNotNull())
    return geolocated.withColumn("second", to_seconds(RING_TIME_COL))

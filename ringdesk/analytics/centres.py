"""Call volume, peak load and staffing requirements per call centre.

`calls` always holds cleaned calls with a `centre_id`, as returned by `with_centre`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    HOUR,
    QUARTER,
    to_local_date,
    time_bucket,
    time_bucket_start,
    time_literal,
)
from ringdesk.functions.columns import alias_columns, zero_if_null, positive_part
from ringdesk.functions.erlang import required_staff
from ringdesk.operators.levels import interval_deltas, sweep_deltas
from ringdesk.operators.rows import repartition_by_keys, union_by_name
from ringdesk.processing.cleaning import call_end
from ringdesk.sources.schemas import DURATION_COL, PICKUP_TIME_COL

QUARTERS_PER_HOUR = HOUR // QUARTER
QUARTERS_PER_DAY = DAY // QUARTER


def build_hourly_series(
    calls: DataFrame, station_directory: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a zero-filled hourly series of calls and load per listed centre, including `end_date`."""
    first_hour = time_bucket(time_literal(start_date), HOUR)
    last_hour = time_bucket(time_literal(end_date), HOUR) + 23
    # Repartition before exploding: the centre list fits in one task, but its hourly rows do not.
    calendar = (
        repartition_by_keys(station_directory.select("centre_id").dropna(), "centre_id")
        .distinct()
        .withColumn("slot", F.explode(F.sequence(first_hour, last_hour, F.lit(1))))
    )
    pickups = calls.select(
        "centre_id",
        *alias_columns(
            slot=time_bucket(PICKUP_TIME_COL, HOUR), talk=positive_part(DURATION_COL)
        ),
    ).filter(F.col("slot").between(first_hour, last_hour))
    hourly_totals = (
        union_by_name(calendar, pickups)
        .groupBy("centre_id", "slot")
        .agg(
            *alias_columns(
                calls=F.count("talk"),
                offered_erlangs=zero_if_null(F.sum("talk")) / HOUR,
            )
        )
    )
    centre_window = Window.partitionBy("centre_id").orderBy("slot")
    return hourly_totals.select(
        "centre_id",
        time_bucket_start("slot", HOUR).alias("hour_start"),
        "calls",
        "offered_erlangs",
        F.avg("calls").over(centre_window.rowsBetween(-23, 0)).alias("calls_mean_24h"),
        F.lag("calls", 7 * 24).over(centre_window).alias("calls_week_before"),
    )


def detect_surge_hours(hourly_series: DataFrame, min_score: float = 6) -> DataFrame:
    """Find spikes in `build_hourly_series` output relative to the same hour of the prior seven days.

    The baseline uses the median and median absolute deviation (MAD), so one earlier surge does not
    mask the next.
    """
    same_hour_window = Window.partitionBy("centre_id", F.hour("hour_start")).orderBy(
        "hour_start"
    )
    history = F.collect_list("calls").over(same_hour_window.rowsBetween(-7, -1))
    abs_deviations = F.transform(
        "history", lambda call_count: F.abs(call_count - F.col("usual_calls"))
    )
    score = (F.col("calls") - F.col("usual_calls")) / F.greatest("deviation", F.lit(1))
    return (
        hourly_series.select(
            "centre_id", "hour_start", "calls", history.alias("history")
        )
        .filter(F.size("history") == 7)
        .withColumn("usual_calls", F.get(F.sort_array("history"), 3))
        .withColumn("deviation", F.get(F.sort_array(abs_deviations), 3))
        .withColumn("surge_score", score)
        .filter(F.col("surge_score") >= min_score)
        .drop("history")
    )


def find_busiest_hours(calls: DataFrame) -> DataFrame:
    """Find the peak-load hour per centre and day, using a sliding window with a 15-minute step."""
    quarter_totals = (
        calls.filter(F.col(DURATION_COL) > 0)
        .groupBy("centre_id", time_bucket(PICKUP_TIME_COL, QUARTER).alias("quarter"))
        .agg(*alias_columns(calls=F.count("*"), load=F.sum(DURATION_COL)))
    )
    quarter = F.col("quarter")
    day_start = quarter - F.pmod(quarter, F.lit(QUARTERS_PER_DAY))
    window_starts = F.sequence(
        F.greatest(quarter - (QUARTERS_PER_HOUR - 1), day_start),
        F.least(quarter, day_start + (QUARTERS_PER_DAY - QUARTERS_PER_HOUR)),
    )
    window_totals = (
        quarter_totals.withColumn("start", F.explode(window_starts))
        .groupBy("centre_id", "start")
        .agg(*alias_columns(busy_calls=F.sum("calls"), load=F.sum("load")))
        .withColumn("busy_start", time_bucket_start("start", QUARTER))
    )
    # The windows that start on the hour cover the day exactly once.
    daily_load = F.sum(F.when(F.minute("busy_start") == 0, F.col("load")))
    busiest = F.min(F.struct(-F.col("load"), "busy_start", "busy_calls", "load"))
    return window_totals.groupBy(
        "centre_id", to_local_date("busy_start").alias("pickup_date")
    ).agg(
        *alias_columns(busy_start=busiest.busy_start, busy_calls=busiest.busy_calls),
        *alias_columns(
            offered_erlangs=busiest.load / HOUR, share_of_day=busiest.load / daily_load
        ),
    )


def compute_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute peak concurrent calls at pickup per centre and day, and when the peak first occurred."""
    centre_key = ["centre_id"]
    deltas = interval_deltas(
        calls.filter(F.col(DURATION_COL) > 0), centre_key, PICKUP_TIME_COL, call_end()
    )
    peak = F.min(F.struct(-F.col("level"), "time", "level"))
    return (
        sweep_deltas(deltas, centre_key, F.count_if(F.col("step") > 0).alias("calls"))
        .filter(F.col("calls") > 0)
        .groupBy(*centre_key, to_local_date("time").alias("pickup_date"))
        .agg(
            *alias_columns(
                calls=F.sum("calls"), peak_calls=peak.level, peak_time=peak.time
            )
        )
    )


def estimate_required_staffing(
    calls: DataFrame, service_level: float = 0.9, target_seconds: float = 15
) -> DataFrame:
    """Estimate the agents required per centre and hour to meet `service_level`.

    The service level is the fraction of calls answered within `target_seconds`.
    """
    offered_load = F.col("talk") / HOUR
    staffing = required_staff(
        offered_load, F.col("talk") / F.col("calls"), service_level, target_seconds
    )
    return (
        calls.filter(F.col(DURATION_COL) > 0)
        .groupBy("centre_id", time_bucket(PICKUP_TIME_COL, HOUR).alias("slot"))
        .agg(*alias_columns(calls=F.count("*"), talk=F.sum(DURATION_COL)))
        .select(
            "centre_id",
            time_bucket_start("slot", HOUR).alias("hour_start"),
            "calls",
            offered_load.alias("offered_erlangs"),
            F.inline(F.array(staffing)),
        )
    )

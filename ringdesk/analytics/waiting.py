"""Service levels and statistics on wait and handle times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    HOUR,
    to_local_date,
    time_bucket,
    time_bucket_start,
)
from ringdesk.functions.columns import alias_columns, zero_if_null, positive_part
from ringdesk.operators.levels import interval_deltas
from ringdesk.operators.ranking import exact_percentiles
from ringdesk.operators.running import RunningAggregate, with_running_aggregates
from ringdesk.sources.schemas import (
    DURATION_COL,
    PICKUP_TIME_COL,
    RING_TIME_COL,
    STATION_COL,
    WAIT_TIME_COL,
)

# Calls that wait longer than this miss the service-level target.
TARGET_WAIT_SECONDS = 15

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def compute_service_levels(
    call_log: DataFrame, target_seconds: int = TARGET_WAIT_SECONDS
) -> DataFrame:
    """Compute the fraction of offered calls answered within the target, per ring hour.

    Expects the full log with `with_call_times` applied, because cleaning drops unanswered calls.
    """
    wait_time = F.when(F.col(WAIT_TIME_COL).isNotNull(), positive_part(WAIT_TIME_COL))
    offered_count = F.count("*")
    within_target_count = F.count_if(wait_time <= target_seconds)
    measures = {
        "offered": offered_count,
        "unanswered": offered_count - F.count(wait_time),
        "answered_in_time": within_target_count,
        "service_level": within_target_count / offered_count,
        "avg_wait_time": F.avg(wait_time),
        "max_wait_time": F.max(wait_time),
    }
    return (
        call_log.groupBy(time_bucket(RING_TIME_COL, HOUR).alias("slot"))
        .agg(*alias_columns(**measures))
        .dropna(subset="slot")
        .select(time_bucket_start("slot", HOUR).alias("hour_start"), *measures)
    )


def compute_waits_by_queue_depth(calls: DataFrame) -> DataFrame:
    """Aggregate wait times by `centre_id` and the number of calls already ringing on arrival."""
    centre_keys = ["centre_id"]
    is_arrival = F.col("step") > 0
    wait_time = F.when(is_arrival, F.col(WAIT_TIME_COL))
    queue_deltas = (
        interval_deltas(
            calls.filter(F.col(WAIT_TIME_COL) >= 0),
            [*centre_keys, WAIT_TIME_COL],
            RING_TIME_COL,
            PICKUP_TIME_COL,
        )
        .groupBy(*centre_keys, "time")
        .agg(
            *alias_columns(
                step=F.sum("step"),
                served=F.count_if(~is_arrival & (F.col(WAIT_TIME_COL) > 0)),
            ),
            *alias_columns(
                calls=F.count(wait_time),
                waited=F.sum(wait_time),
                longest=F.max(wait_time),
            ),
        )
    )
    prior_queue_depth = RunningAggregate(F.sum, "step", exclusive=True)
    queue_depth = zero_if_null("ringing_before") - F.col("served")
    return (
        with_running_aggregates(
            queue_deltas,
            centre_keys,
            "time",
            time_bucket("time", DAY),
            ringing_before=prior_queue_depth,
        )
        .filter(F.col("calls") > 0)
        .groupBy(*centre_keys, queue_depth.alias("queue_depth"))
        .agg(
            *alias_columns(
                calls=F.sum("calls"), avg_wait_time=F.sum("waited") / F.sum("calls")
            ),
            F.max("longest").alias("max_wait_time"),
        )
    )


def compute_station_percentiles(calls: DataFrame) -> DataFrame:
    """Compute exact wait and handle time percentiles per station, excluding negative values."""
    # Avoid `unpivot`: Spark would not reuse the histogram across its two downstream consumers.
    measures = F.explode(
        F.create_map(F.lit("wait"), WAIT_TIME_COL, F.lit("handle"), DURATION_COL)
    )
    unpivoted = calls.select(
        F.col(STATION_COL).alias("station_id"), measures.alias("measure", "seconds")
    )
    unpivoted = unpivoted.filter(F.col("seconds") >= 0)
    return exact_percentiles(
        unpivoted, ["station_id", "measure"], "seconds", **PERCENTILES, longest=100
    )


def estimate_wait_percentiles(calls: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate daily and overall wait percentiles per `centre_id` using mergeable sketches."""
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    estimates = F.percentile_approx(
        F.col(WAIT_TIME_COL).cast("double"), quantiles, round(1 / rank_error)
    )
    grain = F.when(F.grouping("pickup_date") == 1, "all").otherwise("day")
    daily_keys = ["centre_id", "pickup_date"]
    return (
        calls.filter(F.col(WAIT_TIME_COL) >= 0)
        .withColumn("pickup_date", to_local_date(PICKUP_TIME_COL))
        .groupingSets([daily_keys, ["centre_id"]], *daily_keys)
        .agg(*alias_columns(grain=grain, calls=F.count("*"), estimates=estimates))
        .select(
            "grain",
            *daily_keys,
            "calls",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(PERCENTILES)
            ),
        )
    )

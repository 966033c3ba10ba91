"""Rank station-days by how far they deviate from the station's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.clock import to_local_date
from ringdesk.functions.columns import false_if_null, alias_columns, zero_if_null
from ringdesk.operators.ranking import with_ranks
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.sessions import get_parseable_actions
from ringdesk.sources.schemas import (
    DURATION_COL,
    PICKUP_TIME_COL,
    STATION_COL,
    WAIT_TIME_COL,
)
from ringdesk.sources.scratch import materialize

# A station with fewer days of data for a metric falls back to the baseline across all stations.
MIN_DAYS = 5
# A service period with less than this fraction of a station's rows is treated as a clock error.
OUTLIER_FRACTION = 0.1
# Converts a median absolute deviation to a standard deviation, assuming normally distributed data.
MAD_TO_SIGMA = 1.4826

COUNT_COLUMNS = ["calls", "timed_calls", "faulty_calls", "logins", "logouts"]


def score_station_day_anomalies(
    calls: DataFrame, activity: DataFrame, max_gap_days: int = 90
) -> DataFrame:
    """Return one row per station and in-service date, active or not, ranked by `anomaly_score`.

    A station with no activity for more than `max_gap_days` days is considered out of service.

    Six daily metrics are converted to robust z-scores using the station's median and spread. The
    spread is floored at the sampling error expected for that day's volume, so low-volume days are
    not flagged for noise. The score is the Euclidean norm of the six z-scores, and `main_reason`
    names the metric with the largest absolute z-score.
    """
    sqrt_calls = F.sqrt("calls")
    # Metric name -> (value, standard deviation expected from sampling noise alone).
    metrics = {
        "call_volume": (sqrt_calls, F.lit(0.5)),
        "handle_time": (
            F.col("log_handle"),
            F.try_divide(F.lit(0.7), F.sqrt("timed_calls")),
        ),
        "wait_time": (
            F.col("log_wait"),
            F.try_divide(F.lit(0.7), F.sqrt("timed_calls")),
        ),
        "faulty_times": (F.sqrt("faulty_calls"), F.lit(0.5)),
        "login_volume": (F.sqrt("logins"), F.lit(0.5)),
        "unpaired_logins": (F.col("logins") - F.col("logouts"), F.lit(1.0)),
    }
    station_window = Window.partitionBy("station_id")
    days = _fill_missing_days(_aggregate_station_days(calls, activity), max_gap_days)
    days = materialize(
        days.withColumns({name: value for name, (value, _) in metrics.items()})
    )
    moments = days.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in metrics)
    ).first()
    global_stats = {
        name: [round(v or 0.0, 9) for v in pair] for name, pair in zip(metrics, moments)
    }

    def select_baseline(name: str, station_stat: Column, fallback: float) -> Column:
        return F.when(
            F.count(name).over(station_window) >= MIN_DAYS, station_stat
        ).otherwise(fallback)

    def centre_metric(name: str) -> Column:
        return F.col(name) - select_baseline(
            name, F.median(name).over(station_window), global_stats[name][0]
        )

    def compute_z_score(name: str, noise_floor: Column) -> Column:
        spread = select_baseline(
            name,
            MAD_TO_SIGMA * F.median(F.abs(name)).over(station_window),
            global_stats[name][1],
        )
        return zero_if_null(F.try_divide(name, F.greatest(spread, noise_floor)))

    z_scores = days.withColumns(
        {name: centre_metric(name) for name in metrics}
    ).withColumns(
        {
            name: compute_z_score(name, noise_floor)
            for name, (_, noise_floor) in metrics.items()
        }
    )
    score = F.round(F.sqrt(sum(F.col(name) ** 2 for name in metrics)), 6)
    max_deviation = F.greatest(
        *(
            F.struct(*alias_columns(size=F.abs(n), reason=F.lit(n), signed=F.col(n)))
            for n in metrics
        )
    )
    scored = z_scores.select(
        *("station_id", "work_date", "calls", "faulty_calls", "logins", "logouts"),
        *alias_columns(
            anomaly_score=score, main_reason=F.when(score > 0, max_deviation.reason)
        ),
        F.round(max_deviation.signed, 6).alias("main_deviation"),
    )
    return with_ranks(scored, anomaly_rank="anomaly_score")


def _aggregate_station_days(calls: DataFrame, activity: DataFrame) -> DataFrame:
    has_valid_times = false_if_null(
        (F.col(DURATION_COL) >= 0) & (F.col(WAIT_TIME_COL) >= 0)
    )
    pickups = calls.select(
        *alias_columns(
            station_id=F.col(STATION_COL),
            work_date=to_local_date(PICKUP_TIME_COL),
            plausible=has_valid_times,
        ),
        F.when(has_valid_times, F.log1p(DURATION_COL)).alias("log_handle"),
        F.when(has_valid_times, F.log1p(WAIT_TIME_COL)).alias("log_wait"),
    )
    actions = get_parseable_actions(activity).select(
        "station_id", "action_type", to_local_date("action_time").alias("work_date")
    )
    return (
        union_by_name(pickups, actions)
        .groupBy("station_id", "work_date")
        .agg(
            *alias_columns(
                calls=F.count("plausible"), timed_calls=F.count_if("plausible")
            ),
            F.count_if(~F.col("plausible")).alias("faulty_calls"),
            *alias_columns(log_handle=F.avg("log_handle"), log_wait=F.avg("log_wait")),
            F.count_if(F.col("action_type") == "login").alias("logins"),
            F.count_if(F.col("action_type") == "logout").alias("logouts"),
        )
        .dropna(subset=["station_id", "work_date"])
    )


def _fill_missing_days(days: DataFrame, max_gap_days: int) -> DataFrame:
    """Add a row with zero counts for each missing date within a station's service periods."""
    date_window = Window.partitionBy("station_id").orderBy("work_date")
    gap_days = F.datediff("work_date", F.lag("work_date").over(date_window)) - 1
    is_period_start = ~false_if_null(F.col("silence") <= max_gap_days)
    event_count = F.sum(F.col("calls") + F.col("logins") + F.col("logouts"))
    period_events = event_count.over(Window.partitionBy("station_id", "period"))
    is_valid_period = period_events >= OUTLIER_FRACTION * event_count.over(
        Window.partitionBy("station_id")
    )
    gap_dates = F.sequence(
        F.date_sub("work_date", "silence"), F.date_sub("work_date", 1)
    )
    days = materialize(days)
    missing_days = (
        days.withColumn("silence", gap_days)
        .withColumn("period", F.count_if(is_period_start).over(date_window))
        .withColumn("is_real", is_valid_period)
        .filter(F.col("is_real") & F.col("silence").between(1, max_gap_days))
        .select("station_id", F.explode(gap_dates).alias("work_date"))
    )
    return union_by_name(days, missing_days).fillna(0, COUNT_COLUMNS)

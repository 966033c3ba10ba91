"""Forecasting each centre's hourly call volume."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringdesk.functions.clock import to_local_date, time_literal
from ringdesk.functions.columns import alias_columns, zero_if_null
from ringdesk.sources.scratch import materialize

# Call count at which a centre's own hour-of-day seasonality has the same weight as the global one.
PRIOR_CALLS = 200


def forecast_volume(series: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast the `build_hourly_series` output from `cutoff` onward, training on earlier hours.

    Each prediction is the centre's level times the global hour-of-day and weekday seasonality,
    adjusted by the centre's own hourly seasonality, which gains weight with call volume. The
    centre's historical mean is also returned as `baseline_calls`.
    """
    is_history = F.col("hour_start") < time_literal(cutoff)
    hourly_calls = materialize(
        series.select(
            "centre_id",
            "hour_start",
            "calls",
            *alias_columns(
                hour=F.hour("hour_start"),
                weekday=F.weekday(to_local_date("hour_start")),
            ),
            F.when(is_history, F.col("calls")).alias("seen"),
        )
    )

    def mean_over(window: WindowSpec) -> Column:
        return F.try_divide(F.sum("calls").over(window), F.sum("hours").over(window))

    def seasonal_index(period_col: str) -> Column:
        ratio = F.try_divide(
            mean_over(Window.partitionBy(period_col)), mean_over(Window.partitionBy())
        )
        return F.coalesce(ratio, F.lit(1.0))

    # One row per hour of the week.
    seasonality = (
        hourly_calls.groupBy("weekday", "hour")
        .agg(*alias_columns(calls=F.sum("seen"), hours=F.count("seen")))
        .select(
            "weekday",
            "hour",
            (seasonal_index("weekday") * seasonal_index("hour")).alias("shape"),
        )
    )
    unbounded = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    by_centre = unbounded.partitionBy("centre_id")
    by_centre_hour = unbounded.partitionBy("centre_id", "hour")
    exposure = F.sum(F.when(is_history, F.col("shape")))
    level = zero_if_null(
        F.try_divide(F.sum("seen").over(by_centre), exposure.over(by_centre))
    )
    centre_adjustment = (
        PRIOR_CALLS + zero_if_null(F.sum("seen").over(by_centre_hour))
    ) / (PRIOR_CALLS + level * zero_if_null(exposure.over(by_centre_hour)))
    return (
        hourly_calls.join(F.broadcast(seasonality), ["weekday", "hour"])
        .select(
            "centre_id",
            "hour_start",
            F.col("calls").alias("actual_calls"),
            zero_if_null(F.avg("seen").over(by_centre)).alias("baseline_calls"),
            (level * F.col("shape") * centre_adjustment).alias("predicted_calls"),
        )
        .filter(~is_history)
    )

"""Per-call models for handle time and the probability of a slow answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.analytics.waiting import TARGET_WAIT_SECONDS
from ringdesk.functions.clock import QUARTER, to_local_date, time_bucket
from ringdesk.functions.columns import zero_if_null
from ringdesk.models.factors import FactorModel
from ringdesk.operators.joins import lookup
from ringdesk.sources.schemas import (
    DURATION_COL,
    PICKUP_TIME_COL,
    RING_TIME_COL,
    STATION_COL,
    WAIT_TIME_COL,
)


def fit_handle_time(processed: DataFrame) -> FactorModel:
    """Fit a model of log call duration on agent, station and pickup hour."""
    training_df = _with_pickup_hour(processed.filter(F.col(DURATION_COL) >= 0))
    return FactorModel.fit(
        training_df, F.log1p(DURATION_COL), ["agent_id", STATION_COL, "pickup_hour"]
    )


def predict_handle_time(model: FactorModel, calls: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to calls that have an agent, a station and a pickup time."""
    predictions = model.predict(_with_pickup_hour(calls), "log_seconds")
    seconds = F.greatest(F.expm1("log_seconds"), F.lit(0.0))
    return predictions.select(*calls.columns, seconds.alias("predicted_seconds"))


def with_ring_context(calls: DataFrame, timed_log: DataFrame) -> DataFrame:
    """Add the features available at ring time: hour, weekday and station load (`pressure`).

    `pressure` is floor(log2(n)), where n is the station's ring count in `timed_log` for the previous
    15-minute bucket. Buckets with a single ring have zero pressure and are dropped to keep the
    lookup table small.
    """
    quarter_hour = time_bucket(RING_TIME_COL, QUARTER)
    station_load = (
        timed_log.groupBy(STATION_COL, (quarter_hour + 1).alias("quarter"))
        .agg(F.floor(F.log2(F.count("*"))).alias("pressure"))
        .filter(F.col("pressure") > 0)
    )
    features = {
        "ring_hour": F.hour(RING_TIME_COL),
        "ring_weekday": F.weekday(to_local_date(RING_TIME_COL)),
        "pressure": zero_if_null("pressure"),
    }
    joined = lookup(
        calls.withColumn("quarter", quarter_hour),
        station_load,
        [STATION_COL, "quarter"],
    )
    return joined.withColumns(features).drop("quarter")


def fit_slow_answer(
    calls: DataFrame, threshold_seconds: int = TARGET_WAIT_SECONDS
) -> FactorModel:
    """Fit a logistic model of waits over `threshold_seconds` on `with_ring_context` output."""
    factors = [STATION_COL, "ring_hour", "ring_weekday", "pressure"]
    training_df = calls.filter(F.col(WAIT_TIME_COL) >= 0)
    return FactorModel.fit(
        training_df, F.col(WAIT_TIME_COL) > threshold_seconds, factors, logistic=True
    )


def predict_slow_answer(model: FactorModel, calls: DataFrame) -> DataFrame:
    """Add `slow_probability` to calls that have the `with_ring_context` features."""
    return model.predict(calls, "slow_probability")


def _with_pickup_hour(calls: DataFrame) -> DataFrame:
    return calls.withColumn("pickup_hour", F.hour(PICKUP_TIME_COL))

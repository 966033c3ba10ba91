"""Estimating how long a session lasted when its logout is missing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    HOUR,
    QUARTER,
    add_seconds,
    seconds_between,
    time_literal,
    to_seconds,
)
from ringdesk.functions.columns import alias_columns
from ringdesk.operators.joins import lookup
from ringdesk.operators.ranking import exact_percentiles
from ringdesk.processing.sessions import SESSION_KEY
from ringdesk.session import run_concurrently
from ringdesk.sources.scratch import materialize

# Minimum sample sizes for a quarter hour's median: per station, and across all stations.
MIN_STATION_SESSIONS = 100
MIN_QUARTER_SESSIONS = 3
# Fallback used only when there is no training data.
NOMINAL_SHIFT_SECONDS = 6 * HOUR


def estimate_lengths(sessions: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on `observed` sessions before `cutoff` and predict the length of all other sessions.

    Later observed sessions get the role 'test' and their `actual_seconds`; those without a recorded
    logout get the role 'repair'.
    """
    return _predict_non_training_sessions(
        sessions, F.col("login_time") < time_literal(cutoff)
    ).select(
        *SESSION_KEY,
        F.when(F.col("observed"), "test").otherwise("repair").alias("role"),
        "actual_seconds",
        F.col("estimate").cast("double").alias("predicted_seconds"),
    )


def impute_session_ends(sessions: DataFrame) -> DataFrame:
    """Impute unobserved logouts from the estimated length, keeping any earlier `logout_time`."""
    sessions = materialize(sessions)
    logout_time = F.least("logout_time", add_seconds("login_time", F.col("estimate")))
    imputed = _predict_non_training_sessions(sessions, F.lit(True)).withColumn(
        "logout_time", logout_time
    )
    return sessions.filter("observed").union(imputed.select(*sessions.columns))


def _predict_non_training_sessions(
    sessions: DataFrame, training_filter: Column
) -> DataFrame:
    """Train on observed sessions matching `training_filter`; return the rest with an `estimate`.

    Shifts end at fixed times, so login time of day is the best predictor of session length. The
    estimate is the station's median length for the login's quarter hour. With too few sessions, it
    falls back to that quarter hour's median across all stations, then to the global median.
    """
    quarter_hour = F.floor(F.pmod(to_seconds("login_time"), F.lit(DAY)) / QUARTER)
    duration = F.when(F.col("observed"), seconds_between("login_time", "logout_time"))
    sessions = materialize(sessions).select(
        "*", *alias_columns(quarter=quarter_hour, actual_seconds=duration)
    )
    is_training = F.col("observed") & training_filter
    training_df = sessions.filter(is_training)

    def compute_medians(keys: list[str], output_col: str, min_count: int) -> DataFrame:
        medians = exact_percentiles(
            training_df, keys, "actual_seconds", **{output_col: 50}
        )
        return materialize(
            medians.filter(F.col("value_count") >= min_count).drop("value_count")
        )

    station_keys = ["station_id", "quarter"]
    station_medians, quarter_medians, global_median = run_concurrently(
        sessions.sparkSession,
        lambda: compute_medians(station_keys, "at_station", MIN_STATION_SESSIONS),
        lambda: compute_medians(["quarter"], "at_time", MIN_QUARTER_SESSIONS),
        lambda: compute_medians([], "overall", 1).first(),
    )
    joined = lookup(
        lookup(sessions.filter(~is_training), quarter_medians, ["quarter"]),
        station_medians,
        station_keys,
    )
    fallback = global_median[0] if global_median else NOMINAL_SHIFT_SECONDS
    estimate = F.coalesce("at_station", "at_time", F.lit(fallback))
    return joined.withColumn("estimate", estimate)

"""Infer which agent handled a call that is not covered by any session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    time_bucket,
    to_seconds,
)
from ringdesk.functions.columns import alias_columns, zero_if_null, positive_part
from ringdesk.models.session_length import impute_session_ends
from ringdesk.operators.intervals import covers, join_covering
from ringdesk.operators.joins import lookup
from ringdesk.processing.sessions import AGENT_STATION_KEY
from ringdesk.processing.stations import with_centre
from ringdesk.sources.schemas import PICKUP_TIME_COL, STATION_COL
from ringdesk.sources.scratch import materialize

# Grace period before login and after logout during which an agent may take a call.
HANDOVER_SECONDS = 10 * MINUTE
# Additive smoothing applied to an on-duty agent's historical time at the station.
FAMILIARITY_SECONDS = MINUTE

# Likelihood multiplier for each evidence type, relative to station history alone.
EVIDENCE_WEIGHTS = {
    "habit": 1,
    "on_duty_elsewhere": 20,
    "handover": 100,
    "on_duty_in_centre": 500,
}


def infer_agents(
    calls: DataFrame, sessions: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return each call with its `inferred_agent_id`, supporting `evidence` and `confidence`.

    Candidates are the agents who have worked the call's station at that hour of the day, weighted
    by their time there, plus all agents on duty in its centre. Each weight is multiplied by the
    highest `EVIDENCE_WEIGHTS` factor that applies to the agent at pickup time. A station without a
    centre is treated as its own centre. Confidence is the top candidate's share of the total
    weight. Calls without a candidate get nulls.

    Sessions are used as recorded if they are `observed` or, when that column is absent, have a
    logout time. End times are imputed for the rest.
    """
    if "observed" not in sessions.columns:
        sessions = sessions.withColumn("observed", F.col("logout_time").isNotNull())
    imputed_sessions = impute_session_ends(sessions.dropna(subset=AGENT_STATION_KEY))
    imputed_sessions = materialize(
        _with_site(
            imputed_sessions.withColumnRenamed("station_id", STATION_COL), directory
        )
    )
    history = materialize(_aggregate_agent_station_hours(imputed_sessions))
    pickup_key = [STATION_COL, PICKUP_TIME_COL]
    calls = materialize(calls.select("call_id", *pickup_key))
    pickups = _with_site(
        calls.select(*pickup_key, F.hour(PICKUP_TIME_COL).alias("hour")).distinct(),
        directory,
    )
    pickups = materialize(pickups)

    prior_weight = zero_if_null("habit_seconds")
    weight = (prior_weight + FAMILIARITY_SECONDS) * F.col("factor")
    # Detect hot keys from `pickups`, since profiling the pickup-agent pairs would compute them twice.
    on_duty_stats = (
        lookup(
            _at_work(pickups, imputed_sessions),
            history,
            [STATION_COL, "hour", "agent_id"],
            profile=pickups,
        )
        .filter(
            (prior_weight > 0)
            | (F.col("factor") > EVIDENCE_WEIGHTS["on_duty_elsewhere"])
        )
        .groupBy(*pickup_key)
        .agg(
            F.min(_candidate_struct(weight, F.col("factor"))).alias("best_at_work"),
            *alias_columns(
                further_weight=F.sum(weight - prior_weight),
                strangers=F.count_if(prior_weight == 0),
            ),
        )
    )
    # Only the top history-only candidate can be selected, so the rest just add to the total weight.
    history_stats = history.groupBy(STATION_COL, "hour").agg(
        F.min(_candidate_struct(prior_weight, F.lit(EVIDENCE_WEIGHTS["habit"]))).alias(
            "best_regular"
        ),
        *alias_columns(habit_weight=F.sum(prior_weight), regulars=F.count("*")),
    )
    best = F.least("best_at_work", "best_regular")
    evidence = F.coalesce(
        *(
            F.when(best.factor == value, name)
            for name, value in EVIDENCE_WEIGHTS.items()
        )
    )
    predictions = lookup(
        lookup(pickups, on_duty_stats, pickup_key), history_stats, [STATION_COL, "hour"]
    ).select(
        *pickup_key,
        *alias_columns(inferred_agent_id=best.agent_id, evidence=evidence),
        (
            -best.rank / (zero_if_null("habit_weight") + zero_if_null("further_weight"))
        ).alias("confidence"),
        (zero_if_null("regulars") + zero_if_null("strangers")).alias("candidates"),
    )
    return lookup(calls, predictions, pickup_key).withColumn(
        "candidates", zero_if_null("candidates")
    )


def _with_site(rows: DataFrame, directory: DataFrame) -> DataFrame:
    site = F.coalesce(
        F.col("centre_id").cast("string"), F.concat(F.lit("station "), STATION_COL)
    )
    return (
        with_centre(rows, directory, "left").withColumn("site", site).drop("centre_id")
    )


def _candidate_struct(weight: Column, factor: Column) -> Column:
    return F.struct((-weight).alias("rank"), "agent_id", factor.alias("factor"))


def _at_work(pickups: DataFrame, worked: DataFrame) -> DataFrame:
    """Return each pickup's on-duty agents with history at its site, and their evidence `factor`."""
    intervals = worked.select(
        *("agent_id", "login_time", "logout_time"),
        F.col("site").alias("session_site"),
        add_seconds("login_time", -HANDOVER_SECONDS).alias("since"),
        add_seconds("logout_time", HANDOVER_SECONDS).alias("until"),
    )
    site_intervals = lookup(
        intervals, worked.select("agent_id", "site").distinct(), ["agent_id"], "inner"
    )
    is_same_site = F.col("session_site") == F.col("site")
    is_on_duty = covers("login_time", "logout_time", PICKUP_TIME_COL)
    factor = (
        F.when(is_same_site & is_on_duty, EVIDENCE_WEIGHTS["on_duty_in_centre"])
        .when(is_same_site, EVIDENCE_WEIGHTS["handover"])
        .when(is_on_duty, EVIDENCE_WEIGHTS["on_duty_elsewhere"])
    )
    return (
        join_covering(
            pickups, site_intervals, "site", PICKUP_TIME_COL, "since", "until"
        )
        .groupBy(STATION_COL, PICKUP_TIME_COL, "hour", "agent_id")
        .agg(F.max(factor).alias("factor"))
        .dropna(subset="factor")
    )


def _aggregate_agent_station_hours(sessions: DataFrame) -> DataFrame:
    """Sum session seconds by agent, station and hour of day."""

    def cumulative_seconds(time_col: str) -> Column:
        """Return the seconds between the epoch and `time_col` that fall in the row's hour of day."""
        hour_offset = F.pmod(to_seconds(time_col), F.lit(DAY)) - F.col("hour") * HOUR
        return time_bucket(time_col, DAY) * HOUR + F.least(
            positive_part(hour_offset), F.lit(HOUR)
        )

    first_hour = time_bucket("login_time", HOUR)
    hours_per_day = DAY // HOUR
    extra_hours = F.least(
        positive_part(time_bucket("logout_time", HOUR) - first_hour),
        F.lit(hours_per_day - 1),
    )
    return (
        sessions.withColumn(
            "hour", F.explode(F.sequence(first_hour, first_hour + extra_hours))
        )
        .withColumn("hour", F.pmod("hour", F.lit(hours_per_day)).cast("int"))
        .withColumn(
            "seconds",
            cumulative_seconds("logout_time") - cumulative_seconds("login_time"),
        )
        .filter(F.col("seconds") > 0)
        .groupBy(STATION_COL, "hour", "agent_id")
        .agg(F.sum("seconds").alias("habit_seconds"))
    )

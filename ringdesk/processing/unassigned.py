"""Diagnostics for processed calls that could not be assigned to an agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import DAY, seconds_between, time_bucket
from ringdesk.functions.columns import alias_columns, zero_if_null
from ringdesk.operators.joins import lookup
from ringdesk.operators.rows import union_by_name
from ringdesk.operators.running import RunningAggregate, with_running_aggregates
from ringdesk.processing.enrichment import with_agent
from ringdesk.processing.stations import get_known_stations
from ringdesk.sources.schemas import (
    CALL_END_COL,
    PICKUP_TIME_COL,
    PICKUP_EPOCH_COL,
    RING_TIME_COL,
    RING_EPOCH_COL,
    STATION_COL,
)


def expand_unassigned_rows(weighted_calls: DataFrame) -> DataFrame:
    """Expand the output of `compute_call_weights` into the processed rows that have no agent."""
    copy_index = F.explode(F.sequence(F.lit(1), F.col("unassigned_rows")))
    return (
        weighted_calls.filter(F.col("unassigned_rows") > 0)
        .withColumns({"agent_id": F.lit(None).cast("string"), "_copy": copy_index})
        .drop("row_count", "unassigned_rows", "_copy")
    )


def assignment_counts(weighted_calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute six counts that break down why calls are unassigned, for each of two scopes.

    `weighted_calls` is the output of `compute_call_weights` or `with_weight_columns`. Scope 'job'
    covers rows with a non-null station, matching the batch job; 'with_null_stations' covers all
    rows. The two differ when the calls were cleaned with `keep_null_stations`.
    """
    row_count = F.col("row_count")
    unassigned_count = F.col("unassigned_rows")
    has_station = F.col(STATION_COL).isNotNull()
    station_counts = weighted_calls.groupBy(STATION_COL).agg(
        *alias_columns(
            row_count=F.sum(row_count), unassigned_rows=F.sum(unassigned_count)
        )
    )
    metrics = {
        "total_calls": row_count,
        "assigned_calls": row_count - unassigned_count,
        "unassigned_calls": unassigned_count,
        "null_station_calls": F.when(~has_station, row_count),
        "station_without_agent": F.when(has_station, unassigned_count),
        "outside_sessions": F.when(F.col("_staffed"), unassigned_count),
    }

    def aggregate_scope(name: str, condition: Column) -> Column:
        counts = {
            metric: zero_if_null(F.sum(F.when(condition, expr)))
            for metric, expr in metrics.items()
        }
        return F.struct(*alias_columns(scope=F.lit(name), **counts))

    scopes = F.array(
        aggregate_scope("job", has_station),
        aggregate_scope("with_null_stations", F.lit(True)),
    )
    staffed_stations = get_known_stations(sessions, "station_id").withColumn(
        "_staffed", F.lit(True)
    )
    flagged = station_counts.join(staffed_stations, STATION_COL, "left")
    return flagged.agg(scopes.alias("scopes")).select(F.inline("scopes"))


def list_unassigned(processed_calls: DataFrame) -> DataFrame:
    """Return unassigned calls with their raw timestamps and a `reason` of 'no_station' or 'no_agent'."""
    reason = (
        F.when(F.isnull(STATION_COL), "no_station")
        .otherwise("no_agent")
        .alias("reason")
    )
    return processed_calls.filter(F.isnull("agent_id")).select(
        "call_id",
        RING_EPOCH_COL,
        PICKUP_EPOCH_COL,
        CALL_END_COL,
        STATION_COL,
        "agent_id",
        reason,
    )


def list_outside_sessions(processed_calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return unassigned calls whose station has sessions at other times."""
    unassigned_calls = processed_calls.filter(F.isnull("agent_id")).select(
        "call_id", RING_TIME_COL, PICKUP_TIME_COL, CALL_END_COL, STATION_COL, "agent_id"
    )
    return lookup(
        unassigned_calls,
        get_known_stations(sessions, "station_id"),
        [STATION_COL],
        "left_semi",
    )


def with_nearest_session(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Match each call to the agent of its station's previous logout or next login, whichever is nearer.

    Calls without a pickup time are dropped. Ties go to the logout, then to the lowest agent ID.
    """
    calls = calls.filter(F.col(PICKUP_TIME_COL).isNotNull())
    agent_sessions = with_agent(sessions).withColumnRenamed("station_id", STATION_COL)

    def select_events(time_col: str, alias: str) -> DataFrame:
        return agent_sessions.select(
            STATION_COL,
            F.col(time_col).alias(PICKUP_TIME_COL),
            F.col("agent_id").alias(alias),
        )

    def build_event(agent_col: str) -> Column:
        event = F.struct(
            F.col(PICKUP_TIME_COL).alias("time"), F.col(agent_col).alias("agent_id")
        )
        return F.when(F.col(agent_col).isNotNull(), event)

    pickup_events = calls.select(
        STATION_COL, PICKUP_TIME_COL, F.lit(True).alias("asked")
    )
    timeline = (
        union_by_name(
            select_events("logout_time", "leaver"),
            select_events("login_time", "comer"),
            pickup_events,
        )
        .dropna(subset=[STATION_COL, PICKUP_TIME_COL])
        .groupBy(STATION_COL, PICKUP_TIME_COL)
        .agg(
            *alias_columns(
                leaver=F.min("leaver"), comer=F.min("comer"), asked=F.max("asked")
            )
        )
    )
    adjacent_events = with_running_aggregates(
        timeline,
        [STATION_COL],
        PICKUP_TIME_COL,
        time_bucket(PICKUP_TIME_COL, DAY),
        left=RunningAggregate(F.max, build_event("leaver")),
        came=RunningAggregate(
            F.min, build_event("comer"), exclusive=True, reverse=True
        ),
    )

    def build_candidate(event_col: str, distance: Column, side: str) -> Column:
        fields = alias_columns(
            distance_seconds=distance,
            side=F.lit(side),
            nearest_agent_id=F.col(f"{event_col}.agent_id"),
        )
        return F.when(F.col(event_col).isNotNull(), F.struct(*fields))

    nearest = F.least(
        build_candidate(
            "left", seconds_between("left.time", PICKUP_TIME_COL), "after_logout"
        ),
        build_candidate(
            "came", seconds_between(PICKUP_TIME_COL, "came.time"), "before_login"
        ),
    )
    matches = adjacent_events.filter("asked").select(
        STATION_COL, PICKUP_TIME_COL, nearest.alias("nearest")
    )
    fields = ["nearest.nearest_agent_id", "nearest.side", "nearest.distance_seconds"]
    return lookup(
        calls.select("call_id", STATION_COL, PICKUP_TIME_COL),
        matches.select(STATION_COL, PICKUP_TIME_COL, *fields),
        [STATION_COL, PICKUP_TIME_COL],
    )

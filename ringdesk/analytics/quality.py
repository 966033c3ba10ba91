"""Data quality checks on the logs: duplicate ids, clock errors, missing values and unpaired logins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DEFAULT_EPOCH_RULE,
    HOUR,
    EpochRule,
    to_local_date,
    parse_time,
)
from ringdesk.functions.columns import false_if_null, is_finite, alias_columns
from ringdesk.functions.geo import has_location
from ringdesk.operators.joins import lookup
from ringdesk.operators.ranking import exact_percentiles
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.cleaning import with_call_times
from ringdesk.processing.sessions import (
    BLANK,
    LOGIN,
    LOGOUT,
    OTHER,
    build_candidate_sessions,
    classify_actions,
    link_activity,
)
from ringdesk.sources.schemas import (
    CALL_LOG,
    DURATION_COL,
    CALL_END_COL,
    PICKUP_TIME_COL,
    PICKUP_EPOCH_COL,
    RING_TIME_COL,
    RING_EPOCH_COL,
    STATION_COL,
    WAIT_TIME_COL,
)


def find_duplicate_call_ids(call_log: DataFrame) -> DataFrame:
    """Find duplicate call ids. `kind` distinguishes exact duplicates, location changes and conflicts."""
    record_key = [
        "call_id",
        STATION_COL,
        RING_EPOCH_COL,
        PICKUP_EPOCH_COL,
        CALL_END_COL,
    ]
    calls_with_id = call_log.filter(F.col("call_id").isNotNull())
    # Duplicate ids are rare and finding them reads one column, so filter before the later shuffles.
    duplicate_ids = (
        calls_with_id.groupBy("call_id")
        .count()
        .filter(F.col("count") > 1)
        .select("call_id")
    )
    duplicate_kind = (
        F.when(F.col("versions") == 1, "repeat")
        .when(F.col("records") == 1, "relocated")
        .otherwise("conflict")
    )
    return (
        lookup(calls_with_id, duplicate_ids, ["call_id"], "left_semi")
        .groupBy(*CALL_LOG)
        .count()
        .groupBy(*record_key)
        .agg(*alias_columns(row_count=F.sum("count"), versions=F.count("*")))
        .groupBy("call_id")
        .agg(
            *alias_columns(row_count=F.sum("row_count"), versions=F.sum("versions")),
            *alias_columns(
                station_count=F.count_distinct(STATION_COL), records=F.count("*")
            ),
        )
        .withColumn("kind", duplicate_kind)
        .drop("records")
    )


def estimate_utc_offsets(
    calls: DataFrame, epoch_rule: EpochRule = DEFAULT_EPOCH_RULE
) -> DataFrame:
    """Estimate the UTC offset of the logged end times, in hours, per station and day.

    Calls last only minutes, so the median gap between the logged end time and the UTC pickup time
    approximates the offset. A day is `suspect` if it differs from the offset used in cleaning.
    """
    gaps = calls.filter(F.col(DURATION_COL).isNotNull()).select(
        *alias_columns(
            station_id=F.col(STATION_COL), pickup_date=to_local_date(PICKUP_TIME_COL)
        ),
        (F.col(DURATION_COL) + epoch_rule.offset_seconds).alias("gap"),
    )
    offset_hours = F.floor((F.col("median_gap_seconds") + HOUR // 2) / HOUR).cast("int")
    expected_hours = (epoch_rule.offset_seconds + HOUR // 2) // HOUR
    medians = exact_percentiles(
        gaps, ["station_id", "pickup_date"], "gap", median_gap_seconds=50
    )
    return medians.withColumnRenamed("value_count", "calls").withColumns(
        {"offset_hours": offset_hours, "suspect": offset_hours != expected_hours}
    )


def count_station_errors(
    call_log: DataFrame,
    known_stations: DataFrame,
    epoch_rule: EpochRule = DEFAULT_EPOCH_RULE,
) -> DataFrame:
    """Count raw log rows with each type of error per station, including the null station."""
    both_finite = is_finite(RING_EPOCH_COL) & is_finite(PICKUP_EPOCH_COL)
    units_differ = epoch_rule.in_milliseconds(
        RING_EPOCH_COL
    ) != epoch_rule.in_milliseconds(PICKUP_EPOCH_COL)
    error_conditions = {
        "no_call_id": F.isnull("call_id"),
        "no_ring": F.isnull(RING_TIME_COL),
        "no_pickup": F.isnull(PICKUP_TIME_COL),
        "no_end": F.isnull(CALL_END_COL),
        "bad_end": F.col(CALL_END_COL).isNotNull() & parse_time(CALL_END_COL).isNull(),
        "negative_wait": F.col(WAIT_TIME_COL) < 0,
        "negative_duration": F.col(DURATION_COL) < 0,
        "mixed_units": both_finite & units_differ,
        "no_location": ~false_if_null(has_location()),
    }
    error_counts = {
        name: F.count_if(condition) for name, condition in error_conditions.items()
    }
    return (
        with_call_times(call_log, epoch_rule)
        .groupBy(STATION_COL)
        .agg(*alias_columns(row_count=F.count("*"), **error_counts))
        .join(known_stations.withColumn("known", F.lit(True)), STATION_COL, "left")
        .select(
            *alias_columns(
                station_id=F.col(STATION_COL), in_activity=false_if_null(F.col("known"))
            ),
            "row_count",
            *error_conditions,
        )
    )


def audit_activity_log(activity: DataFrame) -> DataFrame:
    """Count paired, unmatched, unparseable and other actions per agent in the deduplicated log."""

    def count_actions(*kinds: int) -> Column:
        return F.count_if(F.col("action_time").isNotNull() & F.col("kind").isin(*kinds))

    def count_logins_followed_by(*kinds: int) -> Column:
        return F.count_if(F.col("next_kind").isin(*kinds))

    counts = {
        "unreadable": F.count("kind") - F.count("action_time"),
        "logins": count_actions(LOGIN),
        "paired": count_logins_followed_by(LOGOUT),
        "missing_logout": count_logins_followed_by(LOGIN),
        "interrupted": count_logins_followed_by(OTHER, BLANK),
        "still_open": count_actions(LOGIN) - F.count("next_kind"),
        "orphan_logouts": count_actions(LOGOUT) - count_logins_followed_by(LOGOUT),
        "other_actions": count_actions(OTHER, BLANK),
    }
    actions_and_sessions = union_by_name(
        classify_actions(activity.distinct()),
        build_candidate_sessions(link_activity(activity)),
    )
    return actions_and_sessions.groupBy("agent_id").agg(*alias_columns(**counts))

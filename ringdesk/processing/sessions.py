"""Sessionization and repair of the agent login/logout log.

The log is partitioned by agent and station and ordered by time. Within the same second, logins
sort first, then logouts, other actions and nulls. A login starts a session, and the next row
determines how it ends:

* a logout ends the session at the logout time;
* another login implies a missing logout, and ends the session one second before that login;
* any other action, or no next row, leaves the session open.

Sessions with a non-positive duration are dropped. Only the last of several duplicate logins can
therefore start a session, so rows are deduplicated before the shuffle to avoid sorting duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    add_seconds,
    from_seconds,
    parse_time,
    time_bucket,
    to_seconds,
)
from ringdesk.functions.columns import false_if_null, alias_columns
from ringdesk.operators.joins import lookup
from ringdesk.operators.rows import repeat_rows, union_by_name
from ringdesk.operators.running import distinct_values_with_next, with_lead
from ringdesk.sources.schemas import AGENT_ACTIVITY, SESSIONS, STATION_COL
from ringdesk.sources.scratch import materialize

AGENT_STATION_KEY = ["agent_id", "station_id"]
SESSION_KEY = [*AGENT_STATION_KEY, "login_time"]

# Action kind codes, in tie-breaking order for actions within the same second.
KIND_BITS = 2
LOGIN, LOGOUT, OTHER, BLANK = range(2**KIND_BITS)


def parse_activity(activity: DataFrame) -> DataFrame:
    """Parse each raw row into agent, station, `action_time` (null if unparseable) and action type."""
    return activity.select(
        F.col("call_taker_id").alias("agent_id"),
        F.col(STATION_COL).alias("station_id"),
        parse_time("action_timestamp").alias("action_time"),
        "action_type",
    )


def get_parseable_actions(activity: DataFrame) -> DataFrame:
    """Return the rows from `parse_activity` with a non-null `action_time`."""
    return parse_activity(activity).filter(F.col("action_time").isNotNull())


def get_unparseable_rows(activity: DataFrame) -> DataFrame:
    """Return the raw rows excluded from sessionization because their timestamp cannot be parsed."""
    return activity.filter(parse_time("action_timestamp").isNull()).select(
        *AGENT_ACTIVITY
    )


def classify_actions(activity: DataFrame) -> DataFrame:
    """Return each row's agent, station, `action_time` (null if unparseable) and action `kind`."""
    return parse_activity(activity).select(
        *AGENT_STATION_KEY, "action_time", _action_kind().alias("kind")
    )


def link_actions(actions: DataFrame) -> DataFrame:
    """Deduplicate the timestamped rows from `classify_actions` and add `next_time` and `next_kind`."""

    def decode_sort_key(key_col: str, time_alias: str, kind_alias: str) -> list[Column]:
        return [
            from_seconds(F.shiftright(key_col, KIND_BITS)).alias(time_alias),
            F.col(key_col).bitwiseAND(2**KIND_BITS - 1).cast("int").alias(kind_alias),
        ]

    sort_key = F.shiftleft(to_seconds("action_time"), KIND_BITS) + F.col("kind")
    linked = distinct_values_with_next(
        actions.withColumn("position", sort_key), AGENT_STATION_KEY, "position", "next"
    )
    return linked.select(
        *AGENT_STATION_KEY,
        *decode_sort_key("position", "action_time", "kind"),
        *decode_sort_key("next", "next_time", "next_kind"),
    )


def build_candidate_sessions(linked_actions: DataFrame) -> DataFrame:
    """Build one session per login, regardless of duration, with the `next_kind` that determines its end."""
    logout_time = (
        F.when(F.col("next_kind") == LOGOUT, F.col("next_time"))
        .when(F.col("next_kind") == LOGIN, add_seconds("next_time", -1))
        .alias("logout_time")
    )
    logins = linked_actions.filter(F.col("kind") == LOGIN)
    return logins.select(
        *AGENT_STATION_KEY,
        F.col("action_time").alias("login_time"),
        logout_time,
        "next_kind",
    )


def build_valid_sessions(linked_actions: DataFrame) -> DataFrame:
    """Build valid sessions from linked actions; `observed` flags those ended by a recorded logout."""
    observed = false_if_null(F.col("next_kind") == LOGOUT).alias("observed")
    return (
        build_candidate_sessions(linked_actions)
        .filter(~_has_non_positive_duration())
        .select(*SESSIONS, observed)
    )


def link_activity(activity: DataFrame) -> DataFrame:
    """Classify a raw activity log and apply `link_actions`."""
    return link_actions(classify_actions(activity))


def build_sessions(activity: DataFrame) -> DataFrame:
    """Return one row per agent session at a station; `logout_time` is null for open sessions."""
    return build_valid_sessions(link_activity(activity)).drop("observed")


def find_invalid_sessions(activity: DataFrame) -> DataFrame:
    """Return one row per login that yields no valid session, with its computed end time and `cause`."""
    cause = F.when(F.col("next_kind") == LOGOUT, "zero_length").otherwise(
        "quick_relogin"
    )
    duplicate_logins = repeat_rows(_find_duplicate_logins(activity), "copies")
    return union_by_name(
        _find_invalid_candidates(activity).select(*SESSIONS, cause.alias("cause")),
        duplicate_logins.withColumn("cause", F.lit("repeated_login")),
    )


def get_valid_actions(activity: DataFrame) -> DataFrame:
    """Return parseable rows, except those at an invalid session's start or end for that agent and station."""
    invalid_times = union_by_name(
        _find_invalid_candidates(activity), _find_duplicate_logins(activity)
    ).select(
        *AGENT_STATION_KEY,
        F.explode(F.array("login_time", "logout_time")).alias("action_time"),
    )
    return lookup(
        get_parseable_actions(activity),
        invalid_times,
        [*AGENT_STATION_KEY, "action_time"],
        "left_anti",
    )


def generate_synthetic_logouts(activity: DataFrame) -> DataFrame:
    """Generate missing logouts: one second before the next login, or with a null time after the last."""
    unpaired_logins = build_candidate_sessions(link_activity(activity)).filter(
        F.coalesce("next_kind", F.lit(BLANK)).isin(LOGIN, BLANK)
    )
    origin = F.when(F.isnull("logout_time"), "open_end").otherwise("missing_logout")
    return union_by_name(
        unpaired_logins, repeat_rows(_find_duplicate_logins(activity), "copies")
    ).select(
        *AGENT_STATION_KEY,
        *alias_columns(
            action_time=F.col("logout_time"), action_type=F.lit("logout"), origin=origin
        ),
    )


def repair_activity(activity: DataFrame) -> DataFrame:
    """Union the parseable rows with the synthetic logouts; `origin` identifies each row's source."""
    logged_actions = get_parseable_actions(activity).withColumn(
        "origin", F.lit("logged")
    )
    return union_by_name(logged_actions, generate_synthetic_logouts(activity))


def with_next_action(activity: DataFrame) -> DataFrame:
    """Return each parseable row with the next action and its time for the same agent and station."""
    action_cols = [*AGENT_STATION_KEY, "action_time", "action_type"]
    distinct_actions = materialize(
        get_parseable_actions(activity).groupBy(*action_cols).agg(_duplicate_count())
    )
    linked_actions = with_lead(
        distinct_actions.withColumn(
            "position", F.struct("action_time", _action_kind(), "action_type")
        ),
        AGENT_STATION_KEY,
        "position",
        time_bucket("action_time", DAY),
        next_action="action_type",
        next_time="action_time",
    )
    # Within a group of duplicates, every row except the last is followed by an identical row.
    duplicates = repeat_rows(distinct_actions, "copies").withColumns(
        {"next_action": F.col("action_type"), "next_time": F.col("action_time")}
    )
    return union_by_name(linked_actions, duplicates).select(
        *action_cols, "next_action", "next_time"
    )


def compare_sessions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return every session in either table with its old and new logout times and `change_kind`."""
    combined = union_by_name(
        old_df.select(
            *SESSION_KEY,
            *alias_columns(old_logout_time=F.col("logout_time"), _old=F.lit(1)),
        ),
        new_df.select(
            *SESSION_KEY,
            *alias_columns(new_logout_time=F.col("logout_time"), _new=F.lit(1)),
        ),
    )
    old_logout = F.max("old_logout_time")
    new_logout = F.max("new_logout_time")
    change_kind = (
        F.when(F.count("_old") == 0, "inserted")
        .when(F.count("_new") == 0, "deleted")
        .when(old_logout.eqNullSafe(new_logout), "unchanged")
        .otherwise("updated")
    )
    return combined.groupBy(*SESSION_KEY).agg(
        *alias_columns(
            old_logout_time=old_logout,
            new_logout_time=new_logout,
            change_kind=change_kind,
        )
    )


def _action_kind() -> Column:
    action = F.col("action_type")
    return (
        F.when(action == "login", LOGIN)
        .when(action == "logout", LOGOUT)
        .when(action.isNotNull(), OTHER)
        .otherwise(BLANK)
    )


def _duplicate_count() -> Column:
    return (F.count("*") - 1).alias("copies")


def _has_non_positive_duration() -> Column:
    return false_if_null(F.col("logout_time") <= F.col("login_time"))


def _find_invalid_candidates(activity: DataFrame) -> DataFrame:
    return build_candidate_sessions(link_activity(activity)).filter(
        _has_non_positive_duration()
    )


def _find_duplicate_logins(activity: DataFrame) -> DataFrame:
    """Return one invalid session per duplicated login, with the number of extra rows in `copies`."""
    return (
        get_parseable_actions(activity)
        .filter(F.col("action_type") == "login")
        .groupBy(*AGENT_STATION_KEY, F.col("action_time").alias("login_time"))
        .agg(_duplicate_count())
        .filter(F.col("copies") > 0)
        .withColumn("logout_time", add_seconds("login_time", -1))
    )

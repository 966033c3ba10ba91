"""Clean the call log by normalising timestamps and dropping incomplete calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DEFAULT_EPOCH_RULE,
    EpochRule,
    add_seconds,
    from_seconds,
    parse_time,
    to_seconds,
)
from ringdesk.functions.columns import is_finite, alias_columns
from ringdesk.sources.schemas import (
    DURATION_COL,
    CALL_END_COL,
    PICKUP_TIME_COL,
    PICKUP_EPOCH_COL,
    RING_TIME_COL,
    RING_EPOCH_COL,
    STATION_COL,
    WAIT_TIME_COL,
)

EPOCH_COLUMNS = (RING_EPOCH_COL, PICKUP_EPOCH_COL)


def with_call_times(
    call_log: DataFrame, rule: EpochRule = DEFAULT_EPOCH_RULE
) -> DataFrame:
    """Add local ring and pickup times, duration and wait time. Unparseable values become null."""
    ring_seconds = F.col("_ring")
    pickup_seconds = F.col("_pickup")
    temp_columns = {
        "_ring": rule.local_seconds(RING_EPOCH_COL),
        "_pickup": rule.local_seconds(PICKUP_EPOCH_COL),
    }
    time_columns = {
        RING_TIME_COL: from_seconds(ring_seconds),
        PICKUP_TIME_COL: from_seconds(pickup_seconds),
        DURATION_COL: to_seconds(parse_time(CALL_END_COL)) - pickup_seconds,
        WAIT_TIME_COL: pickup_seconds - ring_seconds,
    }
    return (
        call_log.withColumns(temp_columns).withColumns(time_columns).drop(*temp_columns)
    )


def clean_calls(
    call_log: DataFrame,
    rule: EpochRule = DEFAULT_EPOCH_RULE,
    *,
    keep_null_stations: bool = False,
) -> DataFrame:
    """Keep calls with a pickup, an end time and (by default) a station, and add local times."""
    is_complete = F.col(PICKUP_EPOCH_COL).isNotNull() & F.col(CALL_END_COL).isNotNull()
    if not keep_null_stations:
        is_complete &= F.col(STATION_COL).isNotNull()
    return with_call_times(call_log.filter(is_complete), rule)


def incomplete_reason() -> Column:
    """Return the reason `clean_calls` drops a row, or null if the row is kept."""
    no_pickup, no_end, no_station = (
        F.isnull(name) for name in (PICKUP_EPOCH_COL, CALL_END_COL, STATION_COL)
    )
    return (
        F.when(no_pickup & no_end & no_station, "unanswered")
        .when(no_pickup, "no_pickup")
        .when(no_end, "no_end")
        .when(no_station, "no_station")
    )


def raw_ring_time() -> Column:
    """Return a raw call's ring time under the default epoch rule, for partitioning by day."""
    return from_seconds(DEFAULT_EPOCH_RULE.local_seconds(RING_EPOCH_COL))


def call_end() -> Column:
    """Return the end timestamp of a call with a known duration."""
    return add_seconds(PICKUP_TIME_COL, F.col(DURATION_COL))


def count_fractional(name: str) -> Column:
    """Count values in a floating-point column that cannot be cast losslessly to bigint."""
    value = F.col(name)
    return F.count_if(
        ~((value >= -(2.0**63)) & (value < 2.0**63) & (value == F.rint(value)))
    )


def audit_epochs(
    call_log: DataFrame,
    columns: Sequence[str] = EPOCH_COLUMNS,
    rule: EpochRule = DEFAULT_EPOCH_RULE,
) -> DataFrame:
    """Report each column's value counts by epoch unit and whether it casts losslessly to bigint."""

    def profile_column(name: str) -> Column:
        value = F.col(name)
        counts = alias_columns(
            column_name=F.lit(name),
            non_null=F.count(value),
            fractional=count_fractional(name),
            second_values=F.count_if(is_finite(value) & ~rule.in_milliseconds(value)),
            millisecond_values=F.count_if(
                is_finite(value) & rule.in_milliseconds(value)
            ),
        )
        return F.struct(*counts)

    return (
        call_log.agg(F.array(*map(profile_column, columns)).alias("profiles"))
        .select(F.inline("profiles"))
        .withColumn("is_integral", F.col("fractional") == 0)
    )


def find_integral_columns(
    df: DataFrame, columns: Sequence[str] = EPOCH_COLUMNS
) -> list[str]:
    """Return the `columns` that exist, are floating-point and contain only whole numbers."""
    dtypes = dict(df.dtypes)
    float_columns = [
        name for name in columns if dtypes.get(name) in ("float", "double")
    ]
    if not float_columns:
        return []
    counts = df.agg(*map(count_fractional, float_columns)).first()
    return [
        name
        for name, fractional_count in zip(float_columns, counts)
        if not fractional_count
    ]


def cast_to_bigint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns, such as those returned by `find_integral_columns`, to bigint."""
    return df.withColumns({name: F.col(name).cast("bigint") for name in columns})

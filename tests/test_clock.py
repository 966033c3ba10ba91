from __future__ import annotations

import math

from pyspark.sql import functions as F

from ringdesk.functions import clock
from ringdesk.functions.clock import EpochRule
from tests.odd_rows import MALFORMED_TIMESTAMPS
from tests.support import assert_rows_equal, at, frame


def assert_expression_results(spark, dtype, expression, cases):
    input_df = frame(spark, [(value,) for value, _ in cases], {"value": dtype})
    assert_rows_equal(input_df.select("value", expression), cases)


def test_converts_epoch_seconds_and_milliseconds_to_local_time(spark):
    cases = [
        (1756702800.0, at("00:00")),
        (1756702800.9, at("00:00")),
        (1756702800999.0, at("00:00")),
        (1741505400.0, at("2025-03-09 02:30")),
        (1e10, at("2286-11-20 12:46:40")),
        (1e10 + 1, at("1970-04-26 12:46:40")),
        (0.0, at("1969-12-31 19:00")),
        (-62135578800.0, at("0001-01-01 00:00")),
        (253402318799999.0, at("9999-12-31 23:59:59")),
        *((value, None) for value in (-62135578801.0, 253402318800000.0, 1e300)),
        *((value, None) for value in (None, math.nan, math.inf, -math.inf)),
    ]
    assert_expression_results(
        spark, "double", clock.from_seconds(EpochRule().local_seconds("value")), cases
    )


def test_utc_offset_and_millisecond_threshold_are_configurable(spark):
    rule = EpochRule(utc_offset_hours=5.5, millisecond_threshold=1000)
    cases = [(1000.0, at("1970-01-01 05:46:40")), (2000.0, at("1970-01-01 05:30:02"))]
    assert_expression_results(
        spark, "double", clock.from_seconds(rule.local_seconds("value")), cases
    )


def test_parses_only_valid_timestamps_in_exact_format(spark):
    valid_timestamps = [
        "2025-09-01 10:00:00",
        "2024-02-29 23:59:59",
        "2025-03-09 02:30:00",
    ]
    cases = [
        *((text, at(text)) for text in valid_timestamps),
        *((t, None) for t in MALFORMED_TIMESTAMPS),
    ]
    assert_expression_results(spark, "string", clock.parse_time("value"), cases)


def test_hour_start_truncates_local_time_including_before_1970(spark):
    cases = [
        (at("2025-03-09 02:59:59"), at("2025-03-09 02:00")),
        (at("1969-12-31 23:30"), at("1969-12-31 23:00")),
    ]
    assert_expression_results(spark, "timestamp_ntz", clock.hour_start("value"), cases)


def test_daylight_saving_does_not_change_durations(spark):
    elapsed_seconds = clock.seconds_between(
        clock.time_literal(at("2025-03-09 01:00")), F.col("value")
    )
    assert_expression_results(
        spark, "timestamp_ntz", elapsed_seconds, [(at("2025-03-09 04:00"), 3 * 3600)]
    )


def test_weeks_start_on_monday(spark):
    cases = [
        (at("2025-09-07 23:59:59"), at("2025-09-01").date()),
        (at("2025-09-08 00:00"), at("2025-09-08").date()),
    ]
    assert_expression_results(spark, "timestamp_ntz", clock.week_start("value"), cases)

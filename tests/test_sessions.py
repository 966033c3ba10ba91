from __future__ import annotations

from ringdesk.processing import sessions
from ringdesk.sources.schemas import AGENT_ACTIVITY
from tests.support import make_action, assert_rows_equal, at, frame

# Maps each case name (also used as the agent ID) to (actions at one station, expected sessions).
CASES = {
    "pair": (["login 10:00", "logout 11:00"], [("10:00", "11:00")]),
    "missed logout": (
        ["login 10:00", "login 12:00", "logout 13:00"],
        [("10:00", "11:59:59"), ("12:00", "13:00")],
    ),
    "still open": (["login 10:00"], [("10:00", None)]),
    "stray logout": (
        ["logout 09:00", "login 10:00", "logout 11:00"],
        [("10:00", "11:00")],
    ),
    "no length": (["logout 10:00", "login 10:00"], []),
    "quick relogin": (
        ["login 10:00", "login 10:00:01", "logout 11:00"],
        [("10:00:01", "11:00")],
    ),
    "copies": (["login 10:00"] * 3 + ["logout 11:00"] * 2, [("10:00", "11:00")]),
    "interrupted": (["login 10:00", "break 10:30", "logout 11:00"], [("10:00", None)]),
    "other case": (["LOGIN 10:00", "logout 11:00"], []),
    "years long": (["login 1969-01-01", "logout 11:00"], [("1969-01-01", "11:00")]),
    None: (["login 10:00", "logout 11:00"], [("10:00", "11:00")]),
}


def make_activity_df(spark):
    rows = [
        make_action(agent, at(event.split()[1]), event.split()[0])
        for agent, (events, _) in CASES.items()
        for event in events
    ]
    return frame(
        spark, [*rows, ("pair", "2025/09/01 10:30:00", "logout", "S1")], AGENT_ACTIVITY
    )


def test_build_sessions_applies_repair_rules(spark):
    expected = [
        (agent, "S1", at(login), logout and at(logout))
        for agent, (_, intervals) in CASES.items()
        for login, logout in intervals
    ]
    assert_rows_equal(sessions.build_sessions(make_activity_df(spark)), expected)


def test_invalid_sessions_are_reported_with_reason(spark):
    expected = [
        ("no length", "S1", at("10:00"), at("10:00"), "zero_length"),
        ("quick relogin", "S1", at("10:00"), at("10:00"), "quick_relogin"),
        *[("copies", "S1", at("10:00"), at("09:59:59"), "repeated_login")] * 2,
    ]
    assert_rows_equal(sessions.find_invalid_sessions(make_activity_df(spark)), expected)


def test_synthetic_logouts_are_added_only_before_login_or_at_end_of_log(spark):
    expected = [
        ("missed logout", "S1", at("11:59:59"), "logout", "missing_logout"),
        ("quick relogin", "S1", at("10:00"), "logout", "missing_logout"),
        *[("copies", "S1", at("09:59:59"), "logout", "missing_logout")] * 2,
        ("still open", "S1", None, "logout", "open_end"),
    ]
    assert_rows_equal(
        sessions.generate_synthetic_logouts(make_activity_df(spark)), expected
    )


def test_agent_sessions_are_built_per_station(spark):
    rows = [
        make_action("A", at("10:00"), "login", "S1"),
        make_action("A", at("10:30"), "login", "S2"),
        make_action("A", at("11:00"), "logout", "S1"),
    ]
    expected = [("A", "S1", at("10:00"), at("11:00")), ("A", "S2", at("10:30"), None)]
    assert_rows_equal(
        sessions.build_sessions(frame(spark, rows, AGENT_ACTIVITY)), expected
    )

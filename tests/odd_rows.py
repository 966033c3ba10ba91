"""Synthetic edge-case and malformed rows for the tests.

The rows share a small set of IDs and timestamps, so ties, duplicates and boundaries are frequent.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from tests.support import make_action, at, make_call, to_epoch_seconds, add_seconds

AGENTS = ["A1", "A2", "A3", "a1", "Å1", "S1", "", None]
STAFFED_STATIONS = ["S1", "S1", "S2", "S3", "007", "", None]
STATIONS = [
    *STAFFED_STATIONS,
    "s1",
    "S1 ",
    "LOGOUTS-ONLY",
    "UNREADABLE-ONLY",
    "LATE-ONLY",
]
ACTIONS = [*["login", "logout"] * 5, "break", "LOGIN", "logout ", "", None]

# Midnight, a week boundary, and an hour that daylight saving skips in the tests' time zone.
BASE_TIMESTAMPS = [
    "2025-09-02 00:00",
    "2025-09-08 00:00",
    "2025-09-23 12:00",
    "2025-03-09 02:00",
]
OFFSET_SECONDS = [-3601, -3600, -60, -1, 0, 0, 1, 2, 59, 60, 900, 3600, 86_400]

MALFORMED_TIMESTAMPS = [
    *(
        "",
        "n/a",
        "2025-09-01",
        "2025-9-1 1:2:3",
        "2025-09-01T10:00:00",
        "2025-09-01 10:00:00 ",
    ),
    *(
        "2025-02-30 10:00:00",
        "2025-09-01 24:00:00",
        "2025-09-01 10:00:00.5",
        "2025/09/01 10:00:00",
    ),
    *("2025-09-01 10:00:00\n", "0000-01-01 00:00:00", "２０２５-09-01 10:00:00"),
]
EDGE_CASE_EPOCHS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.5,
    1e10,
    1e10 + 1,
    1e300,
    -1e15,
]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "007",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    "😀",
]
COORDINATES = [
    *[(15.0, -106.0)] * 4,
    *(
        (15.0005, -106.0),
        (15.01, -106.01),
        (-0.004, 0.004),
        (90.0, 180.0),
        (0.0, -180.0),
    ),
    *((0.0, 0.0), (999.0, 999.0), (None, 1.0), (math.nan, 1.0), (1.0, math.inf)),
]

CALL_LINES = [
    "c1,1756702800,1756702805.0,2025-09-01 00:01:00,1.5E+01,-106,S1",
    "c1,1756702800,1756702805.0,2025-09-01 00:01:00,1.5E+01,-106,S1",
    '"c,2",NaN,+12,"",.5,5.,"S 1"',
    'c3,n/a,1,soon,"15,5",1,S1',
    *(
        "",
        "   ",
        ",,,,,,",
        "short,1",
        "c4,1,2,3,4,5,S1,extra",
        "id,ring,pickup,end,lat,long,seat",
    ),
]
ACTIVITY_LINES = [
    "A1,2025-09-01 10:00:00,login,S1",
    "A1,2025-09-01 10:00:00,login,S1",
    '"A,2","2025-03-09 02:30:00", LOGIN ,""',
    *(
        "",
        " ",
        ",,,",
        "A1,2025-02-30 10:00:00,logout,S1",
        "A1,2025-09-01 10:00:00",
        "a,b,c,d,e",
    ),
]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows for each input table, keyed by table name."""
    rng = Random(seed)
    late_actions = [
        *_make_random_actions(rng, 40),
        make_action("A1", at("2025-09-01 20:00"), "login", "LATE-ONLY"),
    ]
    actions = [
        *_make_random_actions(rng, 500),
        *(
            ("A1", timestamp, "login", "UNREADABLE-ONLY")
            for timestamp in [*MALFORMED_TIMESTAMPS, None]
        ),
        make_action("A2", at("10:00"), "logout", "LOGOUTS-ONLY"),
        make_action("A4", at("1969-12-31 19:00"), "login", "S3"),
        make_action("A4", at("2025-09-05 10:00"), "logout", "S3"),
    ]
    updates = [
        (
            -i,
            add_seconds(3600 * rng.randrange(4)),
            f"c{rng.randrange(90, 130)}",
            *row[1:],
        )
        for i, row in enumerate(rng.choices(_make_random_calls(rng, 6), k=120), start=1)
    ]
    return {
        "call_log": _add_duplicates(
            rng, [*_make_random_calls(rng, 600), *_make_invalid_calls()]
        ),
        "agent_activity": _add_duplicates(rng, actions),
        "call_updates": _add_duplicates(rng, updates),
        "late_activity": [
            (-i, at("12:00"), *row)
            for i, row in enumerate(late_actions + actions[::40], start=1)
        ],
        "call_lines": _make_file_line_rows(CALL_LINES),
        "activity_lines": _make_file_line_rows(ACTIVITY_LINES),
        "stations": [
            *(("S1", -1, "Odd"), ("S2", -1, "Odd"), ("S3", -2, None)),
            *(("007", None, "Odd"), ("", -2, None), ("IDLE", -3, "Odd")),
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    return at(rng.choice(BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS)
    )


def _make_random_actions(rng: Random, count: int) -> list[tuple]:
    choice = rng.choice
    return [
        make_action(
            choice(AGENTS),
            _random_timestamp(rng),
            choice(ACTIONS),
            choice(STAFFED_STATIONS),
        )
        for _ in range(count)
    ]


def _make_random_calls(rng: Random, count: int) -> list[tuple]:
    def randomize_epoch_format(seconds: float) -> float:
        return rng.choice([seconds, seconds, seconds + 0.9, seconds * 1000 + 999])

    rows = []
    for _ in range(count):
        call_id, ring_epoch, pickup_epoch, *rest = make_call(
            (
                rng.choice(EDGE_CASE_IDS)
                if rng.random() < 0.2
                else f"c{rng.randrange(120)}"
            ),
            _random_timestamp(rng),
            rng.choice(STATIONS),
            wait=rng.choice([-1, 0, 1, 15, 16, 60]),
            duration=rng.choice([-5, 0, 1, 58, 59, 60, 600, 3600, 90_000]),
            place=rng.choice(COORDINATES),
        )
        is_answered = rng.random() < 0.9
        rows.append(
            (
                call_id,
                randomize_epoch_format(ring_epoch),
                randomize_epoch_format(pickup_epoch) if is_answered else None,
                *rest,
            )
        )
    return rows


def _make_invalid_calls() -> list[tuple]:
    valid_epoch = to_epoch_seconds(at("2025-09-02 00:00"))
    end_time = "2025-09-02 00:01:00"
    return [
        *(
            ("bad-ring", epoch, valid_epoch, end_time, 15.0, -106.0, "S1")
            for epoch in EDGE_CASE_EPOCHS
        ),
        *(
            ("bad-pickup", valid_epoch, epoch, end_time, 15.0, -106.0, "S3")
            for epoch in EDGE_CASE_EPOCHS
        ),
        *(
            ("bad-end", valid_epoch, valid_epoch, timestamp, 15.0, -106.0, "S2")
            for timestamp in [*MALFORMED_TIMESTAMPS, None]
        ),
        ("moved", valid_epoch, valid_epoch, end_time, 15.0, -106.0, "S1"),
        ("moved", valid_epoch, valid_epoch, end_time, 16.0, -106.0, "S1"),
        (None,) * 7,
    ]


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[0]] * 30]
    rng.shuffle(rows)
    return rows


def _make_file_line_rows(data_lines: list[str]) -> list[tuple]:
    files = {
        "odd.csv": ["header", *data_lines],
        "tidy.csv": ["header", data_lines[0]],
        "bare.csv": [""],
    }
    rows = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
    return [(-i, *row) for i, row in enumerate(rows, start=1)]

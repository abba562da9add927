"""Synthetic tables for a small company, covering every edge case that the input contract allows.

Timestamps fall on a coarse grid with one microsecond of jitter, so that events tie and land exactly on
session, gap and day-close boundaries. The dates span a quarter end and a daylight saving time transition.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from oddhours.schemas import EVENTS
from tests.support import at, make_event

INT_MAX = 2**31 - 1

# Synthetic strings that exercise edge cases in CSV parsing, sorting and comparison.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'a "quote"',
    '""',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "null",
]
EDGE_CASE_STRINGS += ["é", "é", "Ａ", "\U0001f600", "#hash", "\\N", "\t"]

USERS = [f"user{n}" for n in range(9)] + ["", "USER1", "Ａ", "\U0001f600"]
ACTIONS = ["VIEW", "LOGIN", "DOWNLOAD", "DOWNLOAD", "EXPORT", "DELETE", "download"] + [
    "FAILED_LOGIN"
] * 3
RESOURCES = ["wiki", "ledger", "payroll", "both", "unlisted", ""]
LOCATIONS = ["North"] * 6 + [
    "South",
    "Annex",
    "East of the line",
    "West of the line",
    "Gateway",
    "north",
]
STORED_DAYS = 32


def _random_timestamp(rng: random.Random, day: int) -> datetime:
    hour = rng.choice([0, 0, 1, 2, 2, 3, 9, 10, 23, 23])
    minute = rng.choice([0, 0, 5, 10, 20, 50])
    return at(day, hour, minute, rng.choice([0, 0, 0, 0, 1, -1]))


def _random_event(rng: random.Random, day: int) -> dict:
    user = "service" if rng.random() < 1 / 3 else rng.choice(USERS)
    team_folder = (
        f"team{(USERS.index(user) + rng.randrange(2)) // 2}"
        if user in USERS
        else "wiki"
    )
    row = make_event(
        _random_timestamp(rng, day),
        user,
        department=["Finance", "Sales", "Legal"][len(user) % 3],
        role=rng.choice(["Clerk"] * 8 + ["Lead", "Temp"]),
        resource_accessed=rng.choice([*RESOURCES, team_folder]),
        action_type=rng.choice(ACTIONS),
        location=rng.choice(LOCATIONS),
        session_duration_min=rng.choice(
            [-5, 0, 1, 5, 5, 10, 10, 10, 60, 70, 1440, 1441, INT_MAX]
        ),
        is_insider_threat=int(user in USERS[:2] or (user == USERS[2] and day > 20)),
    )
    for column in ("employee_name", "department", "day_of_week", "resource_accessed"):
        if rng.random() < 0.04:
            row[column] = rng.choice(EDGE_CASE_STRINGS)
    for column in (
        "hour_of_day",
        "week_number",
        "is_off_hours",
        "is_weekend",
        "is_insider_threat",
    ):
        if rng.random() < 0.01:
            row[column] = rng.choice([-1, 2, 24, INT_MAX, -INT_MAX - 1])
    return row | {column: None for column in EVENTS.names[2:] if rng.random() < 0.02}


def _generate_stored_log(rng: random.Random) -> list[dict]:
    rows = [_random_event(rng, rng.randrange(STORED_DAYS)) for _ in range(2500)]
    rows += [
        make_event(at(day, 9), "returner")
        for day in (-400, -399, -385, -370, STORED_DAYS - 1)
    ]
    rows += [
        make_event(at(25, 3, n), USERS[0], action_type="EXPORT", is_insider_threat=1)
        for n in range(40)
    ]
    return [
        *rows,
        make_event(at(4, 9), "one day"),
        make_event(datetime(1969, 12, 31, 23, 58), "before the epoch"),
    ]


def _generate_feed(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    rows = [dict(row, received_at=at(STORED_DAYS)) for row in stored_events[:5]]
    for _ in range(900):
        day = rng.choice([6, *range(STORED_DAYS - 1, STORED_DAYS + 5)])
        row = _random_event(rng, day)
        event_time = row["timestamp"] or at(day)
        close_time = datetime.combine(
            event_time.date(), datetime.min.time()
        ) + timedelta(hours=25)
        epsilon = timedelta(microseconds=1)
        row["received_at"] = rng.choice(
            [event_time] * 5
            + [
                event_time + timedelta(hours=1),
                event_time - epsilon,
                close_time,
                close_time - epsilon,
            ]
        )
        row["user_id"] = rng.choice([row["user_id"]] * 30 + [None, "newcomer"])
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    for day in range(STORED_DAYS, STORED_DAYS + 5):
        rows += [
            make_event(at(day, 3, n), "guesser", action_type="FAILED_LOGIN")
            for n in (0, 0, 4, 5, 9, 10)
        ]
    rows += [
        make_event(at(STORED_DAYS + 2, 2, n), "returner", action_type="EXPORT")
        for n in range(9)
    ]
    rows += [
        make_event(at(STORED_DAYS + 3, 2, n), "returner", action_type="EXPORT")
        for n in range(30)
    ]
    rows.append(make_event(at(STORED_DAYS + 4, 12), "first seen today"))
    return rows + [
        make_event(datetime(1970, 1, 1), "no clock", action_type="FAILED_LOGIN")
        for _ in range(3)
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    # Synthetic CSV lines, some of them deliberately malformed.
    bad_values = [
        "x",
        " 1",
        "1.0",
        "+1",
        "١",
        "-",
        "007",
        "-0",
        str(2**31),
        str(2**63),
        "1\n",
    ]
    bad_values += [
        "2026-02-30",
        "2026-3-2",
        "2026-03-02 24:00:00",
        "2026-03-02T10:00:00",
        "0000-01-01",
        "",
    ]
    header, lines = ",".join(EVENTS.names), []
    for row_index in range(900):
        row = _random_event(rng, rng.randrange(STORED_DAYS))
        fields = ["" if row[name] is None else str(row[name]) for name in EVENTS.names]
        fields[5] = fields[5][:19]
        allow_corruption = row_index >= 300
        if allow_corruption and rng.random() < 0.3:
            fields[rng.choice([0, 1, 5, 6, 7, 13, 16])] = rng.choice(bad_values)
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL] * 4 + [csv.QUOTE_ALL])
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        if allow_corruption and rng.random() < 0.2:
            offset = rng.randrange(len(line))
            line = rng.choice(
                [
                    "",
                    header,
                    line[:offset],
                    f'{line[:offset]}"{line[offset:]}',
                    f"{line},",
                    rng.choice(lines),
                ]
            )
        lines += [header, line] if row_index % 150 == 0 else [line]
    rows = [
        {"line_id": n, "file_name": f"file{n // 151}.csv", "line": text}
        for n, text in enumerate(lines)
    ]
    return [*rows, {"line_id": 10**12, "file_name": "header only.csv", "line": header}]


def _generate_corrections(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    log_ids = [row["log_id"] for row in stored_events[:60]] + [None, -1, -2, -3]
    change_types = ["UPSERT"] * 5 + ["DELETE"] * 3 + ["upsert", None]
    changes = [
        _random_event(rng, rng.randrange(-2, STORED_DAYS))
        | {"log_id": rng.choice(log_ids), "change_type": rng.choice(change_types)}
        for _ in range(120)
    ]
    changes += [dict(changes[0], user_id=None, change_type="UPSERT")]
    # These deletes leave one date with no events and change a user's first active day.
    changes += [
        {"log_id": row["log_id"], "change_type": "DELETE"}
        for row in (stored_events[-1], stored_events[2500])
    ]
    return [
        dict(row, change_id=n, changed_at=at(40 + rng.randrange(2)))
        for n, row in enumerate(changes)
    ]


def _rows(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    stored_events = _generate_stored_log(rng)
    dates = [at(day).date() for day in range(STORED_DAYS)]
    return {
        "access_logs": stored_events,
        "siem_feed": _generate_feed(rng, stored_events),
        "log_csv_lines": _generate_csv_lines(rng),
        "log_corrections": _generate_corrections(rng, stored_events),
        "watch_cases": [
            {
                "case_id": case_id,
                "user_id": rng.choice(["service", *USERS[:4]]),
                "opened_at": _random_timestamp(rng, STORED_DAYS + rng.randrange(-2, 4)),
                "closed_at": rng.choice(
                    [None, _random_timestamp(rng, STORED_DAYS + rng.randrange(5))]
                ),
            }
            for case_id in range(20)
        ],
        "resource_catalog": _rows(
            "resource_accessed category is_sensitive",
            *[
                ("wiki", "wiki", False),
                ("ledger", "ledger", True),
                ("ledger", "ledger", True),
            ],
            *[
                ("both", "ledger", True),
                ("both", "wiki", False),
                ("payroll", None, True),
                ("", "blank", None),
            ],
        ),
        "role_grants": _rows(
            "role category",
            *[
                ("Clerk", "wiki"),
                ("Clerk", "wiki"),
                ("Clerk", None),
                ("Lead", "ledger"),
                ("Lead", "vault"),
            ],
        ),
        "business_calendar": _rows(
            "department start_date end_date",
            *[
                ("Finance", dates[3], dates[9]),
                ("Finance", dates[8], dates[12]),
                ("Legal", dates[24], dates[24]),
            ],
            *[
                ("Sales", dates[9], dates[3]),
                (None, dates[0], dates[9]),
                ("Legal", None, dates[9]),
            ],
        ),
        "site_locations": _rows(
            "location latitude longitude",
            *[
                ("North", 60.0, 10.0),
                ("Annex", 60.0, 10.0),
                ("South", 52.0, 10.0),
                ("Gateway", None, 3.0),
            ],
            *[
                ("East of the line", -17.0, -179.9),
                ("West of the line", -17.0, 179.9),
                ("north", float("nan"), 0.0),
            ],
        ),
    }

"""Membership periods and churn, against results worked out by hand for a made-up log."""

from __future__ import annotations

import datetime as dt

from clubhouse.operators.membership import membership_history, monthly_churn

SCHEMA = "change_id long, member_id string, changed_on date, change string"
ROWS = [
    (9, "m1", "2024-04-02", "rejoined"),
    (1, "M1 ", "2024-01-10", " Joined"),
    (2, "M1", "2024-01-20", "joined"),  # already a member
    (3, "M1", "2024-02-29", "lapsed"),
    (4, "M1", "2024-03-01", "LAPSED"),  # already gone
    (5, "M2", "2024-01-05", "lapsed"),  # never joined
    (6, "M3", "2024-01-31", "joined"),
    (7, "M3", "2024-01-31", "lapsed"),
    (8, "M3", "2024-02-01", "moved"),
]


def _log(spark, rows=ROWS):
    return spark.createDataFrame([(i, m, dt.date.fromisoformat(d), c) for i, m, d, c in rows], SCHEMA)


def test_periods(spark):
    day = dt.date
    assert sorted(map(tuple, membership_history(_log(spark)).collect()), key=lambda r: r[:2]) == [
        ("M1", 1, day(2024, 1, 10), day(2024, 2, 29)),
        ("M1", 2, day(2024, 4, 2), None),
        ("M3", 1, day(2024, 1, 31), day(2024, 1, 31)),
    ]


def test_churn(spark):
    got = [tuple(r)[1:] for r in monthly_churn(_log(spark)).orderBy("month").collect()]
    assert got == [(0, 2, 0, 1, 1, None), (1, 0, 0, 1, 0, 1.0), (0, 0, 0, 0, 0, None), (0, 0, 1, 0, 1, None)]


def test_no_entries(spark):
    assert membership_history(_log(spark, [])).count() == monthly_churn(_log(spark, [])).count() == 0

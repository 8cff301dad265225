"""Renewal rules and billing statuses on small made-up clubs with hand-worked answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clubhouse.operators import billing, renewals
from clubhouse.sources.club import Club
from clubhouse.sources.schema import TABLES

D = dt.date
PLANS = [(1, "two-year", Decimal("189.00")), (2, "yearly", Decimal("99.00")),
         (3, "quarterly", Decimal("27.00")), (4, "monthly", Decimal("9.99")), (5, "free", Decimal("0.00"))]


def club(spark, members, cards=(), others=(), transactions=(), charges=()):
    """A made-up club: members as (id, join text, level, current)."""
    rows = {
        "subscription_types": PLANS,
        "members": [
            (m, "Ann", None, "Lee", "F", "01-01-1980", joined, level, current, None, ["Art"])
            for m, joined, level, current in members
        ],
        "card_payment": [
            (cid, m, "Visa", num, 123, exp) for cid, m, num, exp in cards
        ],
        "other_payment": [(aid, m, t, num, mail) for aid, m, t, num, mail in others],
        "member_transactions": list(transactions) or [(1, D(2020, 1, 1), "M000000099", "Approved")],
        "account_charges": list(charges) or [
            (1, 1, D(2020, 1, 1), Decimal("9.99"), "x", True, dt.datetime(2020, 1, 1))
        ],
    }
    frames = {t: spark.createDataFrame(r, TABLES[t].schema) for t, r in rows.items()}
    return Club(spark, None, frames)


def due_ids(db, as_of, rule="literal"):
    return sorted(r["member_id"] for r in renewals.due_members(db, as_of, rule).collect())


def test_month_end_and_leap_day_joiners(spark):
    db = club(spark, [
        ("M1", "2024-01-31", 4, True),
        ("M2", "02-29-2020", 2, True),
    ])
    assert due_ids(db, D(2024, 2, 29)) == ["M2"]
    assert due_ids(db, D(2024, 2, 29), "calendar") == ["M1", "M2"]
    assert due_ids(db, D(2024, 3, 31)) == ["M1"]
    assert due_ids(db, D(2025, 2, 28)) == []
    assert due_ids(db, D(2025, 2, 28), "calendar") == ["M1", "M2"]
    assert due_ids(db, D(2028, 2, 29)) == ["M2"]


def test_quarterly_literal_and_calendar(spark):
    db = club(spark, [("Q1", "2023-02-10", 3, True), ("Q10", "2023-10-10", 3, True)])
    # Literal: joined February, due May, August, November; never in the next February.
    assert [d.month for d in (D(2024, m, 10) for m in range(1, 13)) if due_ids(db, d) == ["Q1"]] == [5, 8, 11]
    assert all(due_ids(db, D(2024, m, 10)) != ["Q10"] for m in range(1, 13))
    cal = [d.month for d in (D(2024, m, 10) for m in range(1, 13)) if "Q10" in due_ids(db, d, "calendar")]
    assert cal == [1, 4, 7, 10]


def test_two_year_parity_and_exclusions(spark):
    db = club(spark, [
        ("T", "2021-06-15", 1, True),
        ("L", "2021-06-15", 4, False),  # lapsed
        ("F", "2021-06-15", 5, True),  # free plan
        ("U", "2026-06-15", 4, True),  # joins later
        ("X", "06-31-2021", 4, True),  # no such day
    ])
    assert due_ids(db, D(2023, 6, 15)) == ["T"]
    assert due_ids(db, D(2024, 6, 15)) == []
    assert due_ids(db, D(2021, 6, 15)) == ["T"]  # the join day itself
    assert due_ids(db, D(2024, 6, 15), "calendar") == []
    assert due_ids(db, D(2025, 6, 15), "calendar") == ["T"]


def test_billing_statuses_and_ranking(spark):
    as_of = D(2025, 3, 5)
    db = club(
        spark,
        members=[
            ("A", "2024-01-05", 4, True),  # two cards: lowest card id pays
            ("B", "2024-01-05", 4, True),  # card and bank: card pays
            ("C", "2024-01-05", 4, True),  # bank only
            ("E", "2024-01-05", 4, True),  # online only
            ("N", "2024-01-05", 4, True),  # nothing usable
            ("X", "2024-01-05", 4, True),  # card expires on the day
            ("P", "2024-01-05", 4, True),  # already billed today
        ],
        cards=[(11, "A", "4000", D(2026, 1, 1)), (10, "A", "4001", D(2026, 1, 1)),
               (12, "B", "4002", D(2026, 1, 1)), (13, "X", "4003", as_of),
               (14, "P", "4004", D(2026, 1, 1))],
        others=[(20, "B", "Bank", "B-20", None), (21, "C", "bank", "B-21", None),
                (22, "E", "PayPal", None, "e@x"), (23, "N", "Bank", None, None),
                (24, "N", "Venmo", None, "n@x")],
        transactions=[(500, as_of, "p ", "Approved"), (400, D(2025, 1, 1), "A", "Approved")],
        charges=[(900, 500, as_of, Decimal("9.99"), "4004", True, dt.datetime(2025, 3, 5))],
    )
    plan = {r["member_id"]: r for r in billing.billing_plan(db, as_of).collect()}
    status = {m: r["status"] for m, r in plan.items()}
    assert status == {
        "A": "billed", "B": "billed", "C": "billed", "E": "billed",
        "N": "no_payment_method", "X": "expired_card", "P": "already_billed",
    }
    assert plan["A"]["account_identification"] == "4001"
    assert plan["B"]["method"] == "card"
    # Keys continue after the maxima, ranked card, bank, online, then member id.
    assert [(m, plan[m]["tran_id"], plan[m]["charge_id"]) for m in "ABCE"] == [
        ("A", 501, 901), ("B", 502, 902), ("C", 503, 903), ("E", 504, 904)
    ]
    assert all(plan[m]["tran_id"] is None for m in "NXP")


def test_nobody_due_bills_nothing(spark):
    db = club(spark, [("A", "2024-01-05", 4, True)])
    assert billing.bill_renewals(db, D(2025, 3, 6)).count() == 0
    assert billing.bill_transactions(db, D(2025, 3, 6)).count() == 0


def test_income_bounds_and_month_split(spark):
    from clubhouse.operators import reports
    from clubhouse.sources.club import read_club
    from tests.compare import rows_of_spark
    from tests.conftest import ODD

    db = read_club(spark, ODD)
    assert reports.monthly_income(db, D(2020, 12, 31), D(2020, 1, 1)).isEmpty()
    assert reports.monthly_income(db, None, D(2020, 1, 1)).isEmpty()
    whole = rows_of_spark(reports.monthly_income(db, D(2019, 1, 1), D(2019, 12, 31)))
    months = []
    for m in range(1, 13):
        end = (D(2019, m + 1, 1) if m < 12 else D(2020, 1, 1)) - dt.timedelta(days=1)
        months += rows_of_spark(reports.monthly_income(db, D(2019, m, 1), end))
    assert sorted(months) == whole
    with pytest.raises(ValueError):
        billing.billing_plan(db, D(2025, 6, 2), D(2025, 6, 1))


def test_edge_parameters(spark):
    from clubhouse.operators import analytics, reports, sketches
    from clubhouse.sources.club import read_club
    from tests.conftest import TINY

    db = read_club(spark, TINY)
    assert reports.member_ledger(db, []).isEmpty()
    assert reports.member_ledger(db, ["  no-such-member "]).isEmpty()
    assert reports.new_signups(db, D(2020, 1, 1), D(2019, 1, 1)).isEmpty()
    assert reports.event_attendance(db, D(2020, 1, 1), D(2019, 1, 1)).isEmpty()
    assert analytics.top_accounts_by_charges(db, 0).isEmpty()
    assert analytics.top_events_by_attendance(db, 3).count() <= 3
    with pytest.raises(ValueError):
        sketches.approx_heavy_accounts(db, 0)
    with pytest.raises(ValueError):
        analytics.top_events_by_attendance(db, -1)

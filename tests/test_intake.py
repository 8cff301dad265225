"""Payment accounts, logins and series as stored, and bills for renewals that were missed."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clubhouse import jobs
from clubhouse.functions.sql import render
from clubhouse.operators import billing, renewals
from clubhouse.operators.updates import RefusedChange
from clubhouse.plans import intake, loads
from clubhouse.plans.billing_run import run_catch_up
from clubhouse.sources.club import read_club
from clubhouse.sources.warehouse import Warehouse
from tests.conftest import TINY

FIRST, LAST = dt.date(2025, 6, 1), dt.date(2025, 6, 30)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_loads_write_both_parts_and_a_rerun_replaces_them(spark):
    root = fresh()
    for publish, table in (
        (intake.publish_payment_accounts, "payment_accounts"),
        (intake.publish_member_logins, "member_logins"),
        (intake.publish_series, "series"),
    ):
        for _ in range(2):
            judged = publish(spark, TINY, root)
            wh = Warehouse(spark, root)
            assert wh.read(table).count() == judged.where("status = 'loaded'").count() > 0
            assert wh.read(f"{table}_quarantine").count() == judged.where("status = 'quarantined'").count()
    assert "password_hash" in wh.read("member_logins").columns
    events = wh.read("events")
    assert events.count() == read_club(spark, TINY)["club_events"].count()
    assert events.where("series_id IS NOT NULL").join(wh.read("series"), "series_id", "left_anti").isEmpty()


def test_one_bad_account_refuses_the_batch(spark):
    root = fresh()
    intake.publish_payment_accounts(spark, TINY, root)
    db = read_club(spark, TINY)
    member = db["members"].first()["member_id"]
    before = Warehouse(spark, root).read("payment_accounts").count()

    # Made-up accounts.
    def batch(*accounts):
        rows = spark.createDataFrame([(i, member, *a) for i, a in accounts], db["other_payment"].schema)
        return {"members": db["members"], "card_payment": db["card_payment"].limit(0), "other_payment": rows}

    good, bad = (-1, ("Bank", "123", None)), (-2, ("Bank", None, "a@example.org"))
    with pytest.raises(RefusedChange):
        intake.change_payment_accounts(spark, root, batch(good, bad))
    assert Warehouse(spark, root).read("payment_accounts").count() == before
    intake.change_payment_accounts(spark, root, batch(good))
    intake.change_payment_accounts(spark, root, batch((-1, ("PayPal", None, "a@example.org"))))
    stored = Warehouse(spark, root).read("payment_accounts")
    assert stored.count() == before + 1
    assert stored.where("account_id = -1").first()["method"] == "online"


def test_missed_renewals_match_a_day_by_day_search(spark, duck_tiny):
    got = {(r["member_id"], r["due_date"]) for r in jobs.catch_up_billing(spark, TINY, FIRST, LAST).collect()}
    billed = {}
    for member, day in duck_tiny.execute("SELECT upper(trim(member_id)), transaction_date FROM member_transactions").fetchall():
        billed.setdefault(member, set()).add(day)
    due = {}
    sql = renewals.RENEWAL_LIST_CALENDAR_SQL
    level = dict(duck_tiny.execute("SELECT member_id, subscription_level FROM members").fetchall())
    for offset in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=offset)
        for member, joined in duck_tiny.execute(f"SELECT member_id, join_date FROM ({render(sql, as_of=day)})").fetchall():
            due[member, day] = joined
    want = set()
    for (member, day), joined in due.items():
        months = (day.year - joined.year) * 12 + day.month - joined.month + renewals.PERIOD_MONTHS[level[member]]
        end = duck_tiny.execute("SELECT (?::DATE + to_months(?))::DATE", [joined, months]).fetchone()[0]
        if not any(day <= b < end for b in billed.get(member.strip().upper(), ())):
            want.add((member, day))
    assert got == want and want


def test_catch_up_bills_once(spark):
    root = fresh()
    loads.load_warehouse(spark, TINY, root)
    wh = Warehouse(spark, root)
    before = {t: wh.read(t).count() for t in ("member_transactions", "account_charges")}
    plan = run_catch_up(spark, root, FIRST, LAST)
    billed = plan.where("status = 'billed'")
    n = billed.count()
    assert n > 0
    for again in (False, True):
        if again:
            assert run_catch_up(spark, root, FIRST, LAST).where("status = 'billed'").isEmpty()
        for table, rows in before.items():
            assert wh.read(table).count() == rows + n
    charges = wh.read("account_charges").join(billed.select("tran_id"), "tran_id")
    assert charges.count() == n == charges.where(F.col("charge_date") == F.lit(LAST)).count()


def test_a_reversed_range_has_no_missed_renewals(spark):
    assert billing.catch_up_plan(read_club(spark, TINY), LAST, FIRST).isEmpty()

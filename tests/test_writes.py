"""Writes: loads, the billing run, validated inserts and updates."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clubhouse import jobs
from clubhouse.operators import billing, reports, updates
from clubhouse.operators.updates import RefusedChange
from clubhouse.plans import changes, loads
from clubhouse.plans.billing_run import run_billing, stage_plan
from clubhouse.sources import warehouse
from clubhouse.sources.club import read_club
from clubhouse.sources.schema import TABLES
from clubhouse.sources.warehouse import Warehouse
from tests.conftest import SMALL, TINY

AS_OF = dt.date(2025, 6, 6)


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def loaded_root(spark):
    root = fresh_root()
    loads.load_warehouse(spark, SMALL, root)
    return root


def test_load_publishes_every_table_with_quarantine(spark, loaded_root):
    wh = Warehouse(spark, loaded_root)
    assert set(wh.versions()) == {*TABLES, "interests", "member_interests", "event_interests", "series"}
    db = wh.club()
    raw = read_club(spark, SMALL)
    # Loaded member ids are canonical, and no loaded key repeats.
    assert db["members"].where(F.col("member_id") != F.upper(F.trim("member_id"))).isEmpty()
    assert db["account_charges"].groupBy("charge_id").count().where("count > 1").isEmpty()
    # Loaded plus quarantined covers every distinct raw row.
    summary = loads.load_warehouse(spark, SMALL, fresh_root())
    by_table = {r["table_name"]: r for r in summary.collect()}
    assert by_table["account_charges"]["loaded"] + by_table["account_charges"]["quarantined"] == (
        raw["account_charges"].distinct().count()
    )


def test_reload_replaces_previous_version(spark):
    root = fresh_root()
    first = {r["table_name"]: r["version"] for r in loads.load_warehouse(spark, TINY, root).collect()}
    second = {r["table_name"]: r["version"] for r in loads.load_warehouse(spark, TINY, root).collect()}
    assert second.items() <= Warehouse(spark, root).versions().items()
    assert all(first[t] != second[t] for t in first)


def _club_with(db, extra_tx, extra_ch):
    return db.with_tables(
        member_transactions=db["member_transactions"].unionByName(extra_tx),
        account_charges=db["account_charges"].unionByName(
            extra_ch.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
        ),
    )


def test_backfill_equals_day_by_day(spark):
    db = read_club(spark, SMALL)
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 14)
    whole = {tuple(r) for r in billing.daily_billing_backfill(db, first, last).collect()}
    stepped = set()
    day = first
    while day <= last:
        plan = billing.billing_plan(db, day).checkpoint()
        stepped |= {(day, *tuple(r)) for r in billing.statuses(plan).collect()}
        db = _club_with(db, billing.new_transactions(plan), billing.new_charges(plan))
        day += dt.timedelta(days=1)
    assert whole == stepped


def test_billing_run_is_idempotent_and_complete(spark):
    root = fresh_root()
    loads.load_warehouse(spark, SMALL, root)
    wh = Warehouse(spark, root)
    before_tx = wh.club()["member_transactions"].count()
    before_ch = wh.club()["account_charges"].count()
    statuses = run_billing(spark, root, AS_OF).collect()
    billed = [r for r in statuses if r["status"] == "billed"]
    assert billed, "the standing day bills somebody"
    counts = {}
    for r in statuses:
        counts[r["status"]] = counts.get(r["status"], 0) + 1
    assert sum(counts.values()) == len({r["member_id"] for r in statuses})
    db = wh.club()
    assert db["member_transactions"].count() == before_tx + len(billed)
    assert db["account_charges"].count() == before_ch + len(billed)
    new_ids = [r["tran_id"] for r in billed]
    per_tran = db["account_charges"].where(F.col("tran_id").isin(new_ids)).groupBy("tran_id").count()
    assert {r["count"] for r in per_tran.collect()} == {1}
    second = {r["member_id"]: r["status"] for r in run_billing(spark, root, AS_OF).collect()}
    assert all(second[r["member_id"]] == "already_billed" for r in billed)
    assert wh.club()["member_transactions"].count() == before_tx + len(billed)
    # A run for another range key sees them billed and writes nothing.
    again = billing.bill_renewals(wh.club(), AS_OF).collect()
    assert {r["member_id"] for r in again if r["status"] == "already_billed"} >= {r["member_id"] for r in billed}
    assert all(r["status"] != "billed" for r in again)


def test_billing_restart_after_stop_adds_no_second_bill(spark):
    root = fresh_root()
    loads.load_warehouse(spark, SMALL, root)
    wh = Warehouse(spark, root)
    # Stop after staging the plan and appending the charges, before transactions.
    run = wh.run_folder("billing", f"{AS_OF.isoformat()}_{AS_OF.isoformat()}")
    plan = billing.billing_plan(wh.club(), AS_OF)
    staged = stage_plan(wh, run, plan)
    wh.append(
        "account_charges",
        billing.new_charges(staged).withColumn("received_at", F.col("charge_date").cast("timestamp_ntz")),
    )
    charges_after_stop = wh.club()["account_charges"].count()
    run_billing(spark, root, AS_OF)
    db = wh.club()
    assert db["account_charges"].count() == charges_after_stop
    billed = staged.where("status = 'billed'").count()
    new_tx = db["member_transactions"].join(staged.select("tran_id"), "tran_id", "left_semi").count()
    assert new_tx == billed


def test_billing_jobs_write_what_they_report(spark):
    raw = read_club(spark, TINY)
    before = {t: raw[t].count() for t in ("member_transactions", "account_charges")}
    last = AS_OF + dt.timedelta(days=2)
    runs = {
        jobs.bill_renewals: {"as_of": AS_OF},
        jobs.daily_billing_backfill: {"first": AS_OF, "last": last},
        jobs.catch_up_billing: {"first": dt.date(2025, 6, 1), "last": dt.date(2025, 6, 30)},
    }
    for job, days in runs.items():
        root = fresh_root()
        ids = {r["tran_id"] for r in job(spark, TINY, root=root, **days).where("status = 'billed'").collect()}
        assert ids
        for _ in range(2):
            wh = Warehouse(spark, root)
            for table, rows in before.items():
                assert wh.read(table).count() == rows + len(ids)
                assert wh.read(table).where(F.col("tran_id").isin(ids)).count() == len(ids)
            assert job(spark, TINY, root=root, **days).where("status = 'billed'").isEmpty()


def test_a_day_of_charges_is_appended_whole_or_not_at_all(spark):
    raw = read_club(spark, SMALL)
    charges = raw["account_charges"]
    earlier = updates.received_before(charges, AS_OF).count()
    root = fresh_root()
    refused = jobs.validated_insert_charges(spark, SMALL, AS_OF, root)
    assert {tuple(r) for r in refused.collect()} == {tuple(r) for r in updates.validated_insert_charges(raw, AS_OF).collect()}
    assert not refused.isEmpty() and Warehouse(spark, root).read("account_charges").count() == earlier
    today = F.to_date("received_at") == F.lit(AS_OF)
    bad = [r["charge_id"] for r in refused.collect()]
    good = raw.with_tables(account_charges=charges.where(~(F.coalesce(today, F.lit(False)) & F.col("charge_id").isin(bad))))
    batch = updates.received_on(good["account_charges"], AS_OF).distinct().count()
    assert batch > 0
    for _ in range(2):
        assert changes.insert_received_charges(spark, root, AS_OF, good).isEmpty()
        assert Warehouse(spark, root).read("account_charges").count() == earlier + batch


def test_refused_charge_batch_leaves_table_unchanged(spark, loaded_root):
    wh = Warehouse(spark, loaded_root)
    db = wh.club()
    before = db["account_charges"].count()
    # A made-up batch: one good charge and one naming an unknown account.
    good = db["account_charges"].limit(1).withColumn("charge_id", F.lit(10**12))
    bad = good.withColumn("charge_id", F.lit(10**12 + 1)).withColumn(
        "account_identification", F.lit("no-such-account")
    )
    with pytest.raises(RefusedChange):
        changes.insert_charges(spark, loaded_root, good.unionByName(bad))
    assert wh.club()["account_charges"].count() == before


def test_paid_member_updates(spark):
    root = fresh_root()
    loads.load_warehouse(spark, TINY, root)
    wh = Warehouse(spark, root)
    one = wh.club()["members"].where("is_current AND subscription_level = 4").first()["member_id"]
    pick = F.col("member_id") == F.lit(one)
    with pytest.raises(RefusedChange):
        changes.update_paid_members(spark, root, pick, {"subscription_level": F.lit(5)}, AS_OF)
    with pytest.raises(RefusedChange):
        changes.update_paid_members(spark, root, pick, {"is_current": F.lit(False)}, AS_OF)
    with pytest.raises(RefusedChange):
        changes.update_paid_members(spark, root, pick, {"subscription_level": F.lit(2), "city": F.lit("x")}, AS_OF)
    changed = changes.update_paid_members(spark, root, pick, {"subscription_level": F.lit(2)}, AS_OF)
    assert {r["subscription_level"] for r in changed.collect()} == {2}
    assert wh.club()["members"].where(pick).first()["subscription_level"] == 2


def test_settle_and_lapse_rewrite_only_their_rows(spark):
    root = fresh_root()
    loads.load_warehouse(spark, TINY, root)
    wh = Warehouse(spark, root)
    before = {r["tran_id"]: r["result"] for r in wh.club()["member_transactions"].collect()}
    settled = {r["tran_id"]: r["new_result"] for r in changes.settle_pending(spark, root).collect()}
    after = {r["tran_id"]: r["result"] for r in wh.club()["member_transactions"].collect()}
    assert set(before) == set(after)
    for t in before:
        assert after[t] == settled.get(t, before[t])
    members_before = {r["member_id"]: r for r in wh.club()["members"].collect()}
    lapsed = {r["member_id"] for r in changes.lapse_members(spark, root, AS_OF).collect()}
    for r in wh.club()["members"].collect():
        old = members_before[r["member_id"]]
        assert r["is_current"] == (False if r["member_id"] in lapsed else old["is_current"])
        assert r.asDict() | {"is_current": None} == old.asDict() | {"is_current": None}


def test_backfill_resumes_from_first_day_not_written(spark):
    root = fresh_root()
    loads.load_warehouse(spark, SMALL, root)
    wh = Warehouse(spark, root)
    first, last = dt.date(2025, 6, 5), dt.date(2025, 6, 7)
    run = wh.run_folder("billing", f"{first.isoformat()}_{last.isoformat()}")
    plan = billing.billing_plan(wh.club(), first, last)
    staged = stage_plan(wh, run, plan)
    # The first day was written completely before the stop.
    day1 = staged.where(F.col("billing_date") == F.lit(first))
    wh.append("account_charges", billing.new_charges(day1).withColumn(
        "received_at", F.col("charge_date").cast("timestamp_ntz")))
    wh.append("member_transactions", billing.new_transactions(day1))
    spark.createDataFrame([(first,)], "billing_date date").write.parquet(f"{run}/done")
    statuses = run_billing(spark, root, first, last)
    db = wh.club()
    billed = staged.where("status = 'billed'")
    assert db["member_transactions"].join(billed.select("tran_id"), "tran_id", "left_semi").count() == billed.count()
    assert db["account_charges"].groupBy("charge_id").count().where("count > 1").isEmpty()
    assert db["member_transactions"].groupBy("tran_id").count().where("count > 1").isEmpty()
    assert statuses.count() == staged.count()


def test_address_change_through_the_report_touches_only_visible_rows(spark):
    root = fresh_root()
    loads.load_warehouse(spark, TINY, root)
    wh = Warehouse(spark, root)
    db = wh.club()
    visible = {r["address_id"] for r in reports.current_paid_members(db).select("address_id").collect()}
    hidden = db["addresses"].where(~F.col("address_id").isin(list(visible))).select("address_id", "city").collect()
    assert visible and hidden
    # Every report row moves to a made-up city; rows outside the report keep theirs.
    changed = changes.update_paid_members(spark, root, F.lit(True), {"city": F.lit("Testville")}, AS_OF)
    assert {r["address_id"] for r in changed.collect()} == visible
    after = {r["address_id"]: r["city"] for r in wh.club()["addresses"].collect()}
    assert all(after[a] == "Testville" for a in visible)
    assert all(after[r["address_id"]] == r["city"] for r in hidden)


def test_error_paths(spark, loaded_root):
    from clubhouse.sources.ingest import ingest_rows

    raw = spark.createDataFrame([("1", "x")], "a string, b string")
    with pytest.raises(ValueError):
        ingest_rows(raw, "member_transactions", by="position")
    with pytest.raises(ValueError):
        ingest_rows(raw, "member_transactions", by="name")
    with pytest.raises(KeyError):
        Warehouse(spark, loaded_root).read("no_such_table")


def test_billing_restart_after_other_jobs_wrote(spark):
    day = dt.date(2025, 6, 24)  # a day on which many members are due
    root = fresh_root()
    loads.load_warehouse(spark, SMALL, root)
    wh = Warehouse(spark, root)
    run = wh.run_folder("billing", f"{day.isoformat()}_{day.isoformat()}")
    # A first attempt stopped while it was being staged; a second one was staged, and wrote one transaction.
    billing.billing_plan(wh.club(), day).limit(1).write.parquet(f"{run}/v-0")
    staged = stage_plan(wh, run, billing.billing_plan(wh.club(), day))
    billed = sorted(staged.where("status = 'billed'").collect(), key=lambda r: r["tran_id"])
    assert len(billed) > 3
    first = staged.where(F.col("tran_id") == billed[0]["tran_id"])
    wh.append("member_transactions", billing.new_transactions(first))
    # Another job then took the second key for an unrelated day, and billed the last member itself.
    schema = wh.club()["member_transactions"].schema
    other = [
        (billed[1]["tran_id"], dt.date(2025, 1, 1), billed[2]["member_id"], "Pending"),
        (billed[-1]["tran_id"] + 50, day, billed[-1]["member_id"], "Pending"),
    ]
    wh.append("member_transactions", spark.createDataFrame(other, "tran_id long, transaction_date date, member_id string, result string").select(*schema.names))
    statuses = {r["member_id"]: r for r in run_billing(spark, root, day).collect()}
    assert statuses[billed[-1]["member_id"]]["status"] == "already_billed"
    db = wh.club()
    members = [r["member_id"] for r in billed]
    todays = db["member_transactions"].where((F.col("transaction_date") == F.lit(day)) & F.col("member_id").isin(members))
    assert sorted(r["member_id"] for r in todays.collect()) == sorted(members)
    charged = db["account_charges"].join(todays.select("tran_id"), "tran_id", "left_semi").collect()
    assert len({r["tran_id"] for r in charged}) == len(charged) == len(members) - 1
    assert db["member_transactions"].groupBy("tran_id").count().where("count > 1").isEmpty()


def test_every_rule_refuses_its_write(spark, loaded_root):
    wh = Warehouse(spark, loaded_root)
    db = wh.club()
    member = db["members"].where("is_current AND subscription_level = 4").first()["member_id"]
    pay = "account_id long, member_id string, account_type string, account_number string, account_email string"
    bank = spark.createDataFrame([(10**12, member, "Bank", None, "made-up@example.com")], pay)
    online = spark.createDataFrame([(10**12, member, "PayPal", "12345", None)], pay)
    charge = db["account_charges"].limit(1).withColumn("charge_id", F.lit(10**12))
    expired = db["card_payment"].where("expiration_date < DATE'2020-01-01'").first()["card_number"]
    series = db["club_events"].where("series IS NOT NULL").limit(1).withColumn("event_id", F.lit(10**12)).withColumn(
        "series", F.col("series").withField("admin_id", F.lit(db["event_staff"].where("staff_type = 'Organizer'").first()["staff_id"]))
    )
    refused = {
        "other_payment": [bank, online],
        "account_charges": [charge.withColumn("account_identification", F.lit(x)) for x in ("no-such-account", expired)],
        "club_events": [series],
        "members": [db["members"].limit(1).withColumns({"member_id": F.lit("M999999999"), "join_date": F.lit("02-30-2020")})],
    }
    for table, batches in refused.items():
        before = db[table].count()
        for batch in batches:
            with pytest.raises(RefusedChange):
                changes.validated_insert(spark, loaded_root, table, batch, AS_OF)
        assert wh.club()[table].count() == before
    for level in (F.lit(None).cast("int"), F.lit(99)):
        with pytest.raises(RefusedChange):
            changes.update_paid_members(spark, loaded_root, F.col("member_id") == member, {"subscription_level": level}, AS_OF)


def test_members_who_can_be_billed_later_are_billed(spark):
    day, root = dt.date(2025, 6, 24), fresh_root()
    loads.load_warehouse(spark, SMALL, root)
    first = {r["member_id"]: r["status"] for r in run_billing(spark, root, day).collect()}
    barred = [m for m, status in first.items() if status == "expired_card"][:5]
    assert barred
    changes.validated_update(
        spark, root, "card_payment", F.col("member_id").isin(barred), {"expiration_date": F.lit(dt.date(2031, 1, 1))}, day
    )
    second = {r["member_id"]: r for r in run_billing(spark, root, day).collect()}
    assert {m for m, r in second.items() if r["status"] == "billed"} == set(barred)
    assert all(second[m]["status"] == "already_billed" for m, status in first.items() if status == "billed")
    db = Warehouse(spark, root).club()
    for m in barred:
        own = db["member_transactions"].where((F.col("member_id") == m) & (F.col("transaction_date") == F.lit(day))).collect()
        assert [r["tran_id"] for r in own] == [second[m]["tran_id"]]
        assert db["account_charges"].where(F.col("tran_id") == own[0]["tran_id"]).count() == 1


def _files(root, table):
    return {str(p) for p in Path(root, table).rglob("*.parquet")}


def test_settling_leaves_other_months_alone(spark):
    root = fresh_root()
    raw = read_club(spark, SMALL)
    wh = Warehouse(spark, root)
    wh.adopt({t: raw[t] for t in ("member_transactions", "account_charges")})
    recent = raw["member_transactions"].where("transaction_date >= DATE'2025-05-01' OR lower(trim(result)) <> 'pending'")
    wh.replace({"member_transactions": recent})  # only May and June 2025 hold pending transactions
    before, files = {r["tran_id"]: r for r in wh.read("member_transactions").collect()}, _files(root, "member_transactions")
    settled = {r["tran_id"]: r["new_result"] for r in changes.settle_pending(spark, root).collect()}
    assert settled
    written = _files(root, "member_transactions") - files
    months = {before[t]["transaction_date"].strftime("%Y-%m") for t in settled}
    assert {p.split("_month=")[1].split("/")[0] for p in written} == months <= {"2025-05", "2025-06"}
    after = {r["tran_id"]: r for r in wh.read("member_transactions").collect()}
    assert after.keys() == before.keys()
    assert all(r["result"] == settled.get(t, before[t]["result"]) for t, r in after.items())
    # Rows appended later reach the months that were written anew as well as the others.
    new = [(10**9, dt.date(2025, 6, 30), "M000000001", "Pending"), (10**9 + 1, dt.date(2014, 1, 1), "M000000001", "Pending")]
    wh.append("member_transactions", spark.createDataFrame(new, wh.read("member_transactions").schema))
    assert wh.read("member_transactions").count() == len(before) + 2
    moved = F.col("tran_id") == 10**9 + 1
    changes.validated_update(spark, root, "member_transactions", moved, {"transaction_date": F.lit(dt.date(2014, 2, 1))}, AS_OF)
    assert wh.read("member_transactions", {"2014-02"}).where(moved).count() == 1 == wh.read("member_transactions").where(moved).count()


def test_many_small_rewrites_are_merged(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_VERSIONS", 3)
    wh = Warehouse(spark, fresh_root())
    # Made-up transactions, one a month.
    rows = [(i, dt.date(2024, i, 5), "M000000002", "Pending") for i in range(1, 9)]
    schema = "tran_id long, transaction_date date, member_id string, result string"
    wh.replace({"member_transactions": spark.createDataFrame(rows, schema)})
    for i, day, member, _ in rows[:6]:
        wh.replace_months("member_transactions", spark.createDataFrame([(i, day, member, "Approved")], schema), {f"2024-{i:02d}"})
    got = {r["tran_id"]: r["result"] for r in wh.read("member_transactions").collect()}
    assert got == {i: "Approved" if i < 7 else "Pending" for i in range(1, 9)}
    assert len(set(wh._current()["member_transactions"][1].values())) <= 4

"""Generic typed ingest, validated insert and validated update for any table."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clubhouse.operators.updates import RefusedChange
from clubhouse.plans import changes, loads
from clubhouse.sources.ingest import ingest_rows
from clubhouse.sources.warehouse import Warehouse
from tests.conftest import TINY

AS_OF = dt.date(2025, 6, 30)


def test_ingest_rows_binds_and_reports(spark):
    # Made-up raw sheet rows, all text, without the identity column.
    raw = spark.createDataFrame(
        [
            ("7", "2025-06-01", "M000000005", "Approved"),
            ("8", "02-30-2025", "M000000006", "Declined"),  # no such day
            ("x9", "06-02-2025", "M000000007", "Pending"),  # tran_id not a number
            ("10", "06-03-2025", "O'Brien", "approved "),
        ],
        "a string, b string, c string, d string",
    )
    typed, rejects = ingest_rows(raw, "member_transactions", by="position")
    rows = {r["tran_id"]: r for r in typed.collect()}
    assert set(rows) == {7, 10}
    assert rows[7]["transaction_date"] == dt.date(2025, 6, 1)
    assert rows[10]["transaction_date"] == dt.date(2025, 6, 3)
    failed = sorted(tuple(r["columns"]) for r in rejects.collect())
    assert failed == [("tran_id",), ("transaction_date",)]
    short = raw.drop("a")
    typed2, _ = ingest_rows(short, "member_transactions", by="position")
    assert typed2.where(F.col("tran_id").isNotNull()).isEmpty()
    assert typed2.count() == 3


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loads.load_warehouse(spark, TINY, folder)
    return folder


def test_validated_insert_accepts_clean_and_refuses_bad(spark, root):
    wh = Warehouse(spark, root)
    members = wh.club()["members"]
    one = members.first()["member_id"]
    before = wh.club()["member_phone"].count()
    # Made-up phone rows: a clean one, then a batch with an unknown member.
    good = spark.createDataFrame([("555-000-0001", one.lower() + " ", "cell")], "phone_number string, member_id string, phone_type string")
    changes.validated_insert(spark, root, "member_phone", good, AS_OF)
    stored = wh.club()["member_phone"].where(F.col("phone_number") == "555-000-0001").collect()
    assert [(r["member_id"], r["phone_type"]) for r in stored] == [(one, "Cell")]
    bad = spark.createDataFrame(
        [("555-000-0002", one, None), ("555-000-0003", "M999999999", None)],
        "phone_number string, member_id string, phone_type string",
    )
    with pytest.raises(RefusedChange):
        changes.validated_insert(spark, root, "member_phone", bad, AS_OF)
    with pytest.raises(RefusedChange):
        changes.validated_insert(spark, root, "member_phone", good, AS_OF)  # key already present
    assert wh.club()["member_phone"].count() == before + 1


def test_validated_update_checks_changed_rows(spark, root):
    wh = Warehouse(spark, root)
    accounts = wh.club()["other_payment"]
    target = accounts.where("account_type <> 'Bank'").first()["account_id"]
    pick = F.col("account_id") == F.lit(target)
    bank = F.col("account_id") == F.lit(accounts.where("account_type = 'Bank'").first()["account_id"])
    with pytest.raises(RefusedChange):  # an online account needs an e-mail
        changes.validated_update(spark, root, "other_payment", bank, {"account_type": F.lit("Swipe")}, AS_OF)
    with pytest.raises(RefusedChange):
        changes.validated_update(spark, root, "other_payment", pick, {"account_id": F.lit(1)}, AS_OF)
    with pytest.raises(RefusedChange):
        changes.validated_update(spark, root, "other_payment", pick, {"account_type": F.lit("Cash")}, AS_OF)
    changed = changes.validated_update(spark, root, "other_payment", pick, {"account_type": F.lit("Swipe")}, AS_OF)
    assert [r["account_type"] for r in changed.collect()] == ["Swipe"]
    assert wh.club()["other_payment"].where(pick).first()["account_type"] == "Swipe"

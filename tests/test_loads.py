"""Schema-checked reads, member-sheet and charge-feed publication, the catalogue write."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from clubhouse.plans import loads
from clubhouse.sources.club import SchemaMismatch, read_club
from clubhouse.sources.ingest import ingest_charge_feed, scan_typed_tables
from clubhouse.sources.schema import TABLES
from clubhouse.sources.warehouse import Warehouse
from tests.conftest import TINY
from tests.test_plans import plan_text

AS_OF = dt.date(2025, 6, 6)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_scan_refuses_a_file_with_another_schema(spark):
    folder = fresh()
    raw = read_club(spark, TINY)
    for name in TABLES:
        frame = raw[name]
        if name == "member_events":
            # Made-up drift: the event id arrives as text.
            frame = frame.withColumn("event_id", F.col("event_id").cast("string"))
        frame.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        scan_typed_tables(spark, folder).collect()


def test_scan_checks_every_file(spark):
    staff = read_club(spark, TINY)["event_staff"].coalesce(1)
    # Made-up drift: of two files, one lacks, adds or retypes a column.
    for drifted in (
        staff.drop("staff_email"),
        staff.withColumn("extra", F.lit(1)),
        staff.withColumn("staff_id", F.col("staff_id").cast("string")),
    ):
        folder = fresh()
        for frame in (staff, drifted):
            frame.write.mode("append").parquet(f"{folder}/event_staff.parquet")
        with pytest.raises(SchemaMismatch):
            scan_typed_tables(spark, folder, ["event_staff"])


def test_scan_counts_across_files_with_columns_in_any_order(spark):
    staff = read_club(spark, TINY)["event_staff"]
    folder = fresh() + "/a b%20c"  # a path that has to be escaped in file names
    for frame in (staff, staff.select(*reversed(staff.columns)), staff.limit(0)):
        frame.write.mode("append").parquet(f"{folder}/event_staff.parquet")
    got = {r["column_name"]: (r["row_count"], r["null_count"]) for r in scan_typed_tables(spark, folder, ["event_staff"]).collect()}
    assert got == {c: (2 * staff.count(), 2 * staff.where(F.col(c).isNull()).count()) for c in staff.columns}


def test_scan_of_files_that_only_spark_can_open(spark):
    # viewfs is a Hadoop file system that maps names to other stores
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.club.link./in", f"file://{TINY}")
    key = lambda r: tuple(r)
    through = scan_typed_tables(spark, "viewfs://club/in", ["event_staff", "club_events"]).collect()
    assert sorted(through, key=key) == sorted(scan_typed_tables(spark, TINY, ["event_staff", "club_events"]).collect(), key=key)


def test_member_sheet_rerun_replaces_both_outputs(spark):
    root = fresh()
    first = loads.publish_member_sheet(spark, TINY, root, AS_OF)
    wh = Warehouse(spark, root)
    v1 = wh.versions()
    loaded = first.where("status = 'loaded'").count()
    quarantined = first.where("status = 'quarantined'").count()
    assert wh.read("members").count() == loaded
    assert wh.read("members_quarantine").count() == quarantined
    loads.publish_member_sheet(spark, TINY, root, AS_OF)
    v2 = wh.versions()
    assert v1["members"] != v2["members"] and v1["members_quarantine"] != v2["members_quarantine"]
    assert wh.read("members").count() == loaded


def test_charge_feed_publication_writes_each_charge_once(spark):
    root = fresh()
    loads.load_warehouse(spark, TINY, root)
    wh = Warehouse(spark, root)
    result = loads.publish_charge_feed(spark, TINY, root)
    after_first = wh.club()["account_charges"].count()
    # A rerun (or a restart after a stop) writes no charge a second time.
    again = loads.publish_charge_feed(spark, TINY, root)
    assert wh.club()["account_charges"].count() == after_first
    assert wh.club()["account_charges"].groupBy("charge_id").count().where("count > 1").isEmpty()
    loaded = result.where("status = 'loaded'").select("charge_id")
    assert loaded.join(wh.club()["account_charges"], "charge_id", "left_anti").isEmpty()
    assert result.count() == again.count()


def test_charge_feed_is_shuffled_once_unless_many_transactions_are_unknown(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        text = plan_text(ingest_charge_feed(read_club(spark, TINY), TABLES["account_charges"].columns))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert text.count("Arguments: hashpartitioning(") == text.count("Arguments: hashpartitioning(charge_id") == 1


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_charge_feed_with_missing_ids_and_repeated_sends(spark, threshold):
    """Charges made up for this test, each with the status it must get."""
    when = dt.datetime(2025, 1, 2, 3)
    rows = [  # charge, transaction, account, times sent
        (1, 10, "a@example.com", 3), (2, 10, "  ", 1), (3, None, "a@example.com", 2), (4, 99, "  ", 1),
        (None, 11, "b@example.com", 2), (5, 11, None, 1), (6, 99, "c@example.com", 1),
    ]
    source, root = fresh(), fresh()
    sent = [(c, t, when.date(), None, a, True, when) for c, t, a, n in rows for _ in range(n)]
    spark.createDataFrame(sent, TABLES["account_charges"].schema).write.parquet(f"{source}/account_charges.parquet")
    spec = TABLES["member_transactions"]
    known = [{"tran_id": i} for i in (10, 10, 11, None)]
    spark.createDataFrame(known, spec.schema).write.parquet(f"{source}/member_transactions.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        got = {r.charge_id: (r.tran_id, r.reason, r.copies) for r in loads.publish_charge_feed(spark, source, root).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    reasons = {2: "missing_account", 3: "unknown_transaction", 4: "unknown_transaction", 6: "unknown_transaction"}
    assert got == {c: (t, reasons.get(c), n) for c, t, _, n in rows}
    wh = Warehouse(spark, root)
    assert sorted(r.charge_id for r in wh.read("account_charges").collect()) == [1, 5]
    refused = wh.read("account_charges_quarantine")
    assert refused.columns == [*TABLES["account_charges"].columns, "reason"]
    assert {r.charge_id: r.reason for r in refused.collect()} == reasons


def test_catalogue_publication(spark):
    root = fresh()
    catalog = loads.publish_interest_catalog(spark, TINY, root)
    stored = Warehouse(spark, root).read("interests")
    assert stored.count() == catalog.count() > 0
    assert stored.groupBy(F.lower("interest")).count().where("count > 1").isEmpty()

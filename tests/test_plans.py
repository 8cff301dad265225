"""Plan checks and partitioning properties."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from clubhouse import jobs
from clubhouse.operators import recommendations
from clubhouse.operators.identity import number_rows
from clubhouse.operators.sizing import join_side
from tests.compare import rows_of_spark
from tests.conftest import ODD, TINY

REPORTS = [
    "monthly_income", "new_signups", "event_attendance", "member_birthdays", "current_member_contact",
    "member_emails", "all_events", "current_paid_members", "attendance_counts", "renewal_list",
    "payment_routing", "check_not_null", "check_value_bounds", "check_primary_keys",
    "check_foreign_keys", "check_charge_accounts", "result_charge_mismatch", "member_lifetime_value",
    "revenue_by_plan_month", "cohort_retention", "decline_rate_by_card_type", "staff_event_load",
    "series_summary", "member_activity_summary", "dunning_list", "approx_attendees_by_month",
    "approx_charge_quantiles", "top_accounts_by_charges", "top_events_by_attendance",
    "series_retention", "failed_payment_recovery",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_products_or_python_rows(spark, name):
    text = plan_text(getattr(jobs, name)(spark, TINY))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"


def test_scans_are_pruned_and_filtered(spark):
    text = plan_text(jobs.monthly_income(spark, TINY))
    assert "PushedFilters: [IsNotNull(success), EqualTo(success,true)" in text
    assert "ReadSchema: struct<charge_id:bigint,tran_id:bigint,charge_total:decimal(19,4),success:boolean>" in text


@pytest.mark.parametrize("name", ["monthly_income", "attendance_counts", "cohort_retention", "contact_households",
                                  "bill_renewals", "interest_catalog", "check_primary_keys"])
def test_results_do_not_depend_on_partitioning(spark, name):
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(rows_of_spark(getattr(jobs, name)(spark, ODD)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_number_rows_is_consecutive_at_any_partitioning(spark, parts):
    # Made-up keys with ties and a skewed first letter.
    keys = [("A", i % 7) for i in range(300)] + [(chr(66 + i % 20), i) for i in range(200)]
    df = spark.createDataFrame(keys, "k string, v long").repartition(parts)
    numbered = number_rows(df, ["k", "v"], start=1000, name="id", partitions=parts)
    ids = sorted(r["id"] for r in numbered.collect())
    assert ids == list(range(1001, 1001 + len(keys)))
    ordered = [(r["k"], r["v"]) for r in numbered.orderBy("id").collect()]
    assert ordered == sorted(ordered)


def test_assign_identity_law(spark):
    out = jobs.assign_identity(spark, ODD)
    tx = spark.read.parquet(f"{ODD}/member_transactions.parquet")
    top = tx.agg(F.max("tran_id")).first()[0]
    ids = sorted(r["tran_id"] for r in out.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("name", ["member_lifetime_value", "revenue_by_plan_month", "check_charge_accounts",
                                  "check_foreign_keys", "attendance_by_topic", "decline_rate_by_card_type",
                                  "failed_payment_recovery"])
def test_results_survive_forced_skew_splitting(spark, name):
    # Hot keys (the house account and card, busy events) are split across tasks here.
    expected = rows_of_spark(getattr(jobs, name)(spark, ODD))
    old = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        got = rows_of_spark(getattr(jobs, name)(spark, ODD))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected


def test_max_key_from_footers_matches_a_scan(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from clubhouse.operators.identity import max_key
    from clubhouse.sources.club import read_club, table_location

    db = read_club(spark, ODD)
    path = table_location(db, "account_charges")
    assert path is not None
    scanned = db["account_charges"].agg(F.max("charge_id")).first()[0]
    assert max_key(db["account_charges"], "charge_id", path) == scanned
    assert spark.conf.get("spark.sql.sources.useV1SourceList").count("parquet") == 1
    # Made-up file written without statistics: the maximum falls back to a scan.
    bare = tmp_path / "bare"
    bare.mkdir()
    pq.write_table(pa.table({"k": [3, 11, 7]}), bare / "part.parquet", write_statistics=False)
    frame = spark.read.parquet(str(bare))
    assert max_key(frame, "k", str(bare)) == 11
    assert table_location(db.with_tables(account_charges=frame), "account_charges") is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_busy_keys_are_dealt_to_several_tasks(spark, no_broadcasts, how):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).when(F.col("id") % 10 < 9, 7).alias("key"))
    side = spark.createDataFrame([(7, "a"), (10, "b"), (10, "c"), (4, "d")], "key long, name string")
    got = join_side(rows, side, False, "key", "id", how)
    assert rows_of_spark(got) == rows_of_spark(rows.join(side, "key", how)) == rows_of_spark(join_side(rows, side, True, "key", "id", how))
    if how in ("left", "inner"):
        assert largest_part(got.where("key = 7")) < 0.6 * 3200


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_recommendations_are_found_without_broadcasts(spark, no_broadcasts):
    # Made-up members who share one topic; M0 already signed up for the best event.
    series = "series struct<series_id: long>"
    day = lambda month: dt.date(2025, month, 1)
    events = [(1, "Talk", day(1), None, ["Art"]), (2, "talk ", day(9), None, ["art "]), (3, "New", day(9), None, ["ART"])]
    db = {
        "members": spark.range(50).select(F.format_string("M%d", "id").alias("member_id"), F.lit(True).alias("is_current"), F.array(F.lit("Art")).alias("interests")),
        "club_events": spark.createDataFrame(events, f"event_id long, event_title string, event_date date, {series}, topics array<string>"),
        "member_events": spark.createDataFrame([("M1", 1), ("M2", 1), ("M0", 2)], "member_id string, event_id long"),
    }
    got = {r.member_id: (r.event_id, r.score) for r in recommendations.event_recommendations(db, day(6), 1).collect()}
    assert got == {f"M{i}": (2, 3.0) for i in range(3, 50)} | {"M0": (3, 1.0), "M1": (2, 6.0), "M2": (2, 6.0)}

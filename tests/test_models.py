"""Recommendations, forecasts and the lapse model against brute force and held-out data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from clubhouse.operators import billing, lapse_model, recommendations, renewals
from clubhouse.operators.reports import distinct_attendance
from clubhouse.operators.topics import catalog_with_keys, event_topic_list
from clubhouse.sources.club import read_club
from tests.conftest import ODD, SMALL, TINY

AS_OF = dt.date(2025, 6, 6)


@pytest.mark.parametrize("folder", [SMALL, ODD])
@pytest.mark.parametrize("k", [1, 3])
def test_recommendations_equal_all_pairs_ranking(spark, folder, k):
    db = read_club(spark, folder)
    got = {(r["member_id"], r["rank"], r["event_id"]) for r in recommendations.event_recommendations(db, AS_OF, k).collect()}
    # Brute force: score every (member, upcoming event) pair sharing a topic.
    catalog = catalog_with_keys(db)
    affinity = recommendations.member_affinity(db, AS_OF, catalog)
    appeal = recommendations.event_appeal(db, AS_OF)
    topics = event_topic_list(db, catalog).select("event_id", "interest_id")
    pairs = (
        affinity.join(topics, "interest_id").join(appeal, "event_id")
        .groupBy("member_id", "event_id").agg(F.max(F.col("affinity") * F.col("appeal")).alias("score"))
        .join(distinct_attendance(db).withColumnRenamed("member_key", "member_id"), ["member_id", "event_id"], "left_anti")
    )
    w = Window.partitionBy("member_id").orderBy(F.col("score").desc(), "event_id")
    want = {
        (r["member_id"], r["rank"], r["event_id"])
        for r in pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).collect()
    }
    assert got == want
    assert got


@pytest.mark.parametrize("folder", [TINY, SMALL])
def test_forecast_due_counts_match_renewal_list(spark, folder):
    db = read_club(spark, folder)
    first, last = dt.date(2025, 6, 7), dt.date(2025, 7, 6)
    forecast = {r["billing_date"]: r for r in billing.renewal_forecast(db, first, last).collect()}
    day = first
    while day <= last:
        due = renewals.due_members(db, day).join(
            db["subscription_types"].select(F.col("sub_id").alias("subscription_level"), "plan_price"),
            "subscription_level",
        )
        rows = due.agg(F.count(F.lit(1)).alias("n"), F.sum("plan_price").alias("amount")).first()
        if rows["n"]:
            assert forecast[day]["due_members"] == rows["n"]
            assert forecast[day]["nominal_amount"] == rows["amount"]
            assert forecast[day]["expected_amount"] <= float(rows["amount"])
        else:
            assert day not in forecast
        day += dt.timedelta(days=1)


def test_lapse_model_learns_a_planted_signal(spark):
    # Made-up members: those who stopped paying long ago tend to lapse.
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        gap = rnd.uniform(0, 900)
        lapsed = 1.0 if rnd.random() < (0.9 if gap > 450 else 0.1) else 0.0
        feats = {f: rnd.uniform(0, 10) for f in lapse_model.FEATURES}
        feats["days_since_payment"] = gap
        rows.append((f"M{i:09d}", 4, lapsed, *[feats[f] for f in lapse_model.FEATURES]))
    schema = "member_id string, subscription_level int, label double, " + ", ".join(
        f"{f} double" for f in lapse_model.FEATURES
    )
    df = spark.createDataFrame(rows, schema)
    train, test = df.randomSplit([0.8, 0.2], seed=3)
    model = lapse_model.fit_lapse_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.8


def test_lapse_model_on_tables_is_no_worse_than_the_majority(spark):
    features = lapse_model.member_features(read_club(spark, SMALL), AS_OF).checkpoint()
    train, test = features.randomSplit([0.8, 0.2], seed=5)
    scored = lapse_model.lapse_probability(lapse_model.fit_lapse_model(train), test)
    acc = scored.select(F.avg(((F.col("lapse_risk") >= 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    majority = test.select(F.avg("label")).first()[0]
    assert acc >= max(majority, 1 - majority) - 0.02
    risks = lapse_model.lapse_risk_model(read_club(spark, TINY), AS_OF)
    assert risks.where((F.col("lapse_risk") < 0) | (F.col("lapse_risk") > 1)).isEmpty()

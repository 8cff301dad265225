"""Which members lapse: a model learned from billing and attendance history.

Features are computed per member with Spark aggregations (one pass per fact
table, combined map-side, so the house account adds one partial row per
task): tenure, plan, successful and failed payments, days since the last
payment, events attended, days since the last event, and which payment
methods are on file. The label is a lapsed membership. The classifier is
MLlib's logistic regression, trained with distributed tree aggregation; the
fitted pipeline then scores current members.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.functions.columns import club_date, member_key
from clubhouse.operators import renewals as rn
from clubhouse.operators.analytics import counted_payments
from clubhouse.operators.reports import distinct_attendance, event_lookup

Tables = Mapping[str, DataFrame]

FEATURES = (
    "tenure_days", "plan_1", "plan_2", "plan_3", "plan_4", "plan_5", "payments",
    "failed_attempts", "days_since_payment", "events_attended", "days_since_event",
    "has_card", "has_other_account",
)


def member_features(db: Tables, as_of: dt.date) -> DataFrame:
    """One row per member: member_id, subscription_level, label, and FEATURES."""
    today = F.lit(as_of)
    members = db["members"].select(
        "member_id", member_key("member_id").alias("_mk"), "subscription_level",
        (~F.col("is_current")).cast("double").alias("label"),
        club_date("join_date").alias("_joined"),
    )
    paid = counted_payments(db).where(F.col("charge_date") <= today).groupBy("_mk").agg(
        F.count(F.lit(1)).alias("payments"), F.max("charge_date").alias("_last_paid")
    )
    tx = db["member_transactions"].select("tran_id", member_key("member_id").alias("_mk"))
    failed = (
        db["account_charges"].where(~F.col("success") & (F.col("charge_date") <= today))
        .select("tran_id", "charge_id").distinct()
        .join(tx, "tran_id")
        .groupBy("_mk").agg(F.count(F.lit(1)).alias("failed_attempts"))
    )
    events = event_lookup(db, "event_date", where=F.col("event_date") <= today)
    seen = (
        distinct_attendance(db).join(events, "event_id")
        .groupBy(F.col("member_key").alias("_mk"))
        .agg(F.count(F.lit(1)).alias("events_attended"), F.max("event_date").alias("_last_event"))
    )
    cards = db["card_payment"].select(member_key("member_id").alias("_mk")).distinct().withColumn(
        "has_card", F.lit(1.0)
    )
    others = db["other_payment"].where(
        rn.is_bank("account_type") | rn.is_online("account_type")
    ).select(member_key("member_id").alias("_mk")).distinct().withColumn("has_other_account", F.lit(1.0))
    joined = (
        members.join(paid, "_mk", "left").join(failed, "_mk", "left").join(seen, "_mk", "left")
        .join(cards, "_mk", "left").join(others, "_mk", "left")
    )
    tenure = F.coalesce(F.datediff(today, "_joined"), F.lit(0))
    out = joined.select(
        "member_id", "subscription_level", "label",
        tenure.cast("double").alias("tenure_days"),
        *[(F.col("subscription_level") == i).cast("double").alias(f"plan_{i}") for i in range(1, 6)],
        F.coalesce("payments", F.lit(0)).cast("double").alias("payments"),
        F.coalesce("failed_attempts", F.lit(0)).cast("double").alias("failed_attempts"),
        F.coalesce(F.datediff(today, "_last_paid"), tenure).cast("double").alias("days_since_payment"),
        F.coalesce("events_attended", F.lit(0)).cast("double").alias("events_attended"),
        F.coalesce(F.datediff(today, "_last_event"), tenure).cast("double").alias("days_since_event"),
        F.coalesce("has_card", F.lit(0.0)).alias("has_card"),
        F.coalesce("has_other_account", F.lit(0.0)).alias("has_other_account"),
    )
    return out


def fit_lapse_model(features: DataFrame) -> PipelineModel:
    """Fit logistic regression (features standardised internally) on labelled rows."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True
        ),
    ])
    return pipeline.fit(features)


def lapse_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Scored rows with `lapse_risk`, the predicted probability of lapsing."""
    scored = model.transform(features)
    return scored.withColumn("lapse_risk", vector_to_array("probability")[1])


def lapse_risk_model(db: Tables, as_of: dt.date) -> DataFrame:
    """Train on every member's history, then score the current members."""
    features = member_features(db, as_of).checkpoint()
    model = fit_lapse_model(features)
    current = features.where(F.col("label") == 0.0)
    return lapse_probability(model, current).select("member_id", "subscription_level", "lapse_risk")

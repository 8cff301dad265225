"""A stored income summary that is brought up to date instead of being worked out anew.

The warehouse table `income_summary` is a log: a row says what a month's income
is after a refresh, and the last one of a month counts. A refresh adds rows only
for months with new income, so the stored rows of all other months stay.

A refresh first stages what it will settle and write, then does it. After a stop,
the next refresh finishes that plan; its rows hold whole amounts, so nothing is
counted twice. One refresh at a time may run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.functions.columns import month_start
from clubhouse.operators import reports, updates
from clubhouse.operators.sizing import measured_side
from clubhouse.plans.changes import apply_settlement
from clubhouse.sources.club import Club, checkpoint_root
from clubhouse.sources.warehouse import Warehouse, latest_attempt, stage_plan, staged_plan

SUMMARY = "income_summary"
MONEY = "decimal(29,4)"
EVER = (dt.date(1900, 1, 1), dt.date(9999, 12, 31))


def stored_income(wh: Warehouse) -> DataFrame:
    """(month, income) as the summary has it."""
    return wh.read(SUMMARY).groupBy("month").agg(F.max_by("income", "refresh").alias("income"))


def added_income(db: Club, settlement: DataFrame, counted_before: dt.datetime) -> DataFrame:
    """(month, arrived, settled): income of charges that came since, and of transactions that become approved."""
    month = month_start("transaction_date").alias("month")
    approved = settlement.where(F.col("new_result") == "Approved").select("tran_id")
    late = reports.successful_charges(db).where(F.col("received_at") >= F.lit(counted_before)).dropDuplicates(["charge_id"])
    late = measured_side(late.select("tran_id", "charge_total"))
    arrived = reports.approved_transactions(db).select("tran_id", month).join(late, "tran_id")
    fresh = db["member_transactions"].select("tran_id", month).join(measured_side(approved), "tran_id")
    settled = reports.counted_income_rows(db, measured_side(fresh))
    part = lambda rows, own: rows.select("month", *[
        (F.col("charge_total") if c == own else F.lit(0).cast("decimal(19,4)")).alias(c) for c in ("arrived", "settled")
    ])
    return part(arrived, "arrived").unionByName(part(settled, "settled")).groupBy("month").agg(
        F.sum("arrived").alias("arrived"), F.sum("settled").alias("settled")
    )


def refresh_income_summary(spark: SparkSession, root: str, since: dt.datetime, raw: Club | None = None) -> DataFrame:
    """Settle pending transactions and add new income to the stored summary; return the months that changed.

    Columns: month, income_before, arrived, settled, income_after. A warehouse
    without a summary starts with the income of charges received before `since`;
    later refreshes go on from the charges that the last one saw. Tables that the
    warehouse does not hold yet are read from `raw`.
    """
    wh = Warehouse(spark, root)
    checkpoint_root(spark)
    if raw is not None:
        wh.adopt({t: raw[t] for t in ("member_transactions", "account_charges")})
    db = wh.club(raw)
    if SUMMARY not in wh.versions():
        early = db["account_charges"].where(F.col("received_at") < F.lit(since))
        first = reports.monthly_income(db.with_tables(account_charges=early), *EVER)
        wh.replace({SUMMARY: first.select("month", "income", F.lit(since).cast("timestamp_ntz").alias("counted_before"), F.lit(0).alias("refresh"))})
    run = wh.run_folder("income-summary", "refresh")
    attempt = latest_attempt(wh, f"{run}/staged")
    if attempt is None or attempt == latest_attempt(wh, f"{run}/finished"):
        state = wh.read(SUMMARY).agg(F.max("counted_before").alias("before"), F.max("refresh").alias("refresh")).first()
        before = state["before"] or since
        settlement = stage_plan(wh, f"{run}/settlement", updates.settle_pending_transactions(db))
        added = added_income(db, settlement, before).join(stored_income(wh), "month", "left")
        income = F.coalesce("income", F.lit(0)).cast(MONEY)
        seen = db["account_charges"].agg(F.expr("max(received_at) + INTERVAL '0.000001' SECOND")).first()[0]
        plan = stage_plan(wh, run, added.select(
            "month", income.alias("income_before"), F.col("arrived").cast(MONEY).alias("arrived"), F.col("settled").cast(MONEY).alias("settled"),
            (income + F.col("arrived") + F.col("settled")).cast(MONEY).alias("income_after"),
            F.lit(max(before, seen or before)).cast("timestamp_ntz").alias("counted_before"), F.lit((state["refresh"] or 0) + 1).alias("refresh"),
        ))
    else:
        plan, settlement = staged_plan(wh, run), staged_plan(wh, f"{run}/settlement")
    apply_settlement(wh, settlement)
    wh.append(SUMMARY, plan.select("month", F.col("income_after").alias("income"), "counted_before", "refresh"))
    done = spark.createDataFrame([(latest_attempt(wh, f"{run}/staged"),)], "attempt string")
    done.write.mode("append").parquet(f"{run}/finished")
    return plan.drop("counted_before", "refresh")


REFRESH_INCOME_SQL = """
WITH ch AS (SELECT DISTINCT charge_id, tran_id, charge_total, received_at FROM account_charges WHERE success),
tx AS (SELECT tran_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, lower(trim(result)) AS result
       FROM member_transactions),
inc AS (SELECT tx.month,
               CASE WHEN tx.result = 'approved' AND received_at < $since THEN charge_total ELSE 0 END AS b,
               CASE WHEN tx.result = 'approved' AND received_at >= $since THEN charge_total END AS a,
               CASE WHEN tx.result = 'pending' THEN charge_total END AS s
        FROM ch JOIN tx USING (tran_id) WHERE tx.result IN ('approved', 'pending'))
SELECT month, CAST(sum(b) AS DECIMAL(29,4)) AS income_before, CAST(coalesce(sum(a), 0) AS DECIMAL(29,4)) AS arrived,
       CAST(coalesce(sum(s), 0) AS DECIMAL(29,4)) AS settled,
       CAST(sum(b) + coalesce(sum(a), 0) + coalesce(sum(s), 0) AS DECIMAL(29,4)) AS income_after
FROM inc GROUP BY month HAVING count(a) + count(s) > 0
"""

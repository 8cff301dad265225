"""Writing the charges of retried payments to a warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.operators.retries import retry_plan
from clubhouse.plans.billing_run import open_books
from clubhouse.plans.changes import apply_settlement
from clubhouse.sources.club import Club
from clubhouse.sources.schema import TABLES
from clubhouse.sources.warehouse import Warehouse, latest_attempt, stage_plan, staged_plan


def _approve(wh: Warehouse, plan: DataFrame) -> None:
    """Set the transactions to Approved that a plan's charges paid."""
    apply_settlement(wh, plan.where("success").select("tran_id", F.lit("Approved").alias("new_result")))


def retry_failed_payments(spark: SparkSession, root: str, as_of: dt.date, days: int = 30, raw: Club | None = None) -> DataFrame:
    """Charge failed billings again on another account, dated `as_of`; return the plan.

    The plan is staged before anything is written. After a stop, the next run for
    the day first approves what charges already written have paid. It then makes a
    new plan, in which every transaction charged that day is left alone. Tables
    that the warehouse does not hold yet are read from `raw`.
    """
    wh = open_books(spark, root, raw)
    run = wh.run_folder("retries", as_of.isoformat())
    attempt = latest_attempt(wh, f"{run}/staged")
    if attempt is not None and attempt != latest_attempt(wh, f"{run}/finished"):
        written = wh.read("account_charges").where(F.col("charge_date") == F.lit(as_of)).select("charge_id", "tran_id")
        _approve(wh, staged_plan(wh, run).join(written, ["charge_id", "tran_id"], "left_semi"))
    plan = stage_plan(wh, run, retry_plan(wh.club(raw), as_of, days))
    charges = plan.where(F.col("status") == "retried").withColumns({
        "charge_date": F.lit(as_of), "charge_total": F.col("amount"), "received_at": F.lit(as_of).cast("timestamp_ntz"),
    })
    wh.append("account_charges", charges.select(*TABLES["account_charges"].columns))
    _approve(wh, plan)
    wh.finish(run)
    return plan

"""The daily billing run against a warehouse, safe to rerun and to restart.

One run covers a range of days (one day for the daily run, many for a
backfill):

1. The billing plan is computed once and staged in a folder of its own under
   `_runs/billing/<first>_<last>`; a marker names it when it is complete. A
   restart goes on with the last complete plan.
2. A restart first compares the plan with what was written since. A member
   whom another job billed that day is not billed again, and keys that
   another job took are replaced by new ones, in a new staged plan.
3. All transactions of the plan are written, then all charges, then a marker
   that the plan is finished. After a stop, rows already present are skipped.

A later run for the same days makes a new plan. It reports billed members as
already billed, and bills those who could not be billed before and now can.
One run at a time may write to a warehouse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.functions.columns import member_key
from clubhouse.operators import billing
from clubhouse.operators.identity import max_key, number_rows
from clubhouse.sources.club import Club, checkpoint_root, table_location
from clubhouse.sources.warehouse import Warehouse, latest_attempt, stage_plan, staged_plan


#: What billing appends to.
BOOKS = ("member_transactions", "account_charges")


def _reconciled(wh: Warehouse, run: str, plan: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The plan with other jobs' bills and keys taken into account."""
    db = wh.club()
    ids = plan.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("tran_id", "charge_id") for f in (F.min, F.max)]).first()
    if ids["min_tran_id"] is None:
        return plan
    tx, charges = db["member_transactions"], db["account_charges"]
    owners = tx.where(F.col("tran_id").between(ids["min_tran_id"], ids["max_tran_id"])).select(
        "tran_id", F.struct(member_key("member_id").alias("m"), F.col("transaction_date").alias("d")).alias("_owner")
    )
    charged = charges.where(F.col("charge_id").between(ids["min_charge_id"], ids["max_charge_id"])).select(
        "charge_id", F.col("tran_id").alias("_charged")
    ).dropDuplicates(["charge_id"])
    billed = tx.where(F.col("transaction_date").between(F.lit(first), F.lit(last))).select(
        F.struct(member_key("member_id").alias("m"), F.col("transaction_date").alias("d")).alias("_bill"),
        F.lit(True).alias("_elsewhere"),
    ).distinct()
    own = F.struct(member_key("member_id").alias("m"), F.col("billing_date").alias("d"))
    state = (
        plan.withColumn("_bill", own)
        .join(owners, "tran_id", "left").join(charged, "charge_id", "left").join(billed, "_bill", "left")
        .withColumn("_ours", F.coalesce(F.col("_owner") == F.col("_bill"), F.lit(False)))
        .withColumn("_other", (F.col("status") == "billed") & ~F.col("_ours") & F.col("_elsewhere").isNotNull())
        .withColumn("_tran", (F.col("status") == "billed") & F.col("_owner").isNotNull() & ~F.col("_ours"))
        .withColumn("_charge", F.col("_tran") | F.coalesce(F.col("_charged") != F.col("tran_id"), F.lit(False)))
        .checkpoint()
    )
    if state.where(F.col("_other") | F.col("_charge")).isEmpty():
        return plan
    next_tran = max(max_key(tx, "tran_id", table_location(db, "member_transactions")), ids["max_tran_id"])
    next_charge = max(max_key(charges, "charge_id", table_location(db, "account_charges")), ids["max_charge_id"])
    numbered = number_rows(state, [(~F.col("_charge")).cast("int"), "billing_date", "member_id"], name="_n")
    tran = F.when(F.col("_tran"), F.col("_n") + next_tran).otherwise(F.col("tran_id"))
    charge = F.when(F.col("_charge"), F.col("_n") + next_charge).otherwise(F.col("charge_id"))
    fixed = numbered.withColumns({
        "tran_id": F.when(~F.col("_other"), tran),
        "charge_id": F.when(~F.col("_other"), charge),
        "status": F.when(F.col("_other"), F.lit("already_billed")).otherwise(F.col("status")),
    })
    return stage_plan(wh, run, fixed.select(*plan.columns))


def open_books(spark: SparkSession, root: str, raw: Club | None) -> Warehouse:
    """The warehouse, which starts with the transactions and charges of `raw` if it has none."""
    wh = Warehouse(spark, root)
    checkpoint_root(spark)
    if raw is not None:
        wh.adopt({table: raw[table] for table in BOOKS})
    return wh


def _bill(wh: Warehouse, job: str, make_plan, raw: Club | None, first: dt.date, last: dt.date, charged_on: dt.date | None = None) -> DataFrame:
    """Write what a plan bills, and return the plan.

    A plan that a stop left incomplete is finished; otherwise a new one is made,
    which bills only members who have no bill yet.
    """
    run = wh.run_folder(job, f"{first.isoformat()}_{last.isoformat()}")
    attempt = latest_attempt(wh, f"{run}/staged")
    restart = attempt is not None and attempt != latest_attempt(wh, f"{run}/finished")
    if restart:
        plan = _reconciled(wh, run, staged_plan(wh, run), first, last)
    else:
        plan = stage_plan(wh, run, make_plan(wh.club(raw), first, last))
    charges = billing.new_charges(plan)
    if charged_on:
        charges = charges.withColumn("charge_date", F.lit(charged_on))
    rows = {
        "member_transactions": (billing.new_transactions(plan), "tran_id", "transaction_date"),
        "account_charges": (charges.withColumn("received_at", F.col("charge_date").cast("timestamp_ntz")), "charge_id", "charge_date"),
    }
    for table, (new, key, date) in rows.items():  # a charge comes after its transaction
        if restart:
            held = wh.read(table).where(F.col(date).between(F.lit(first), F.lit(last)))
            new = new.join(held.select(key), key, "left_anti").select(*new.columns)
        wh.append(table, new)
    wh.finish(run)
    return plan


def run_billing(
    spark: SparkSession, root: str, first: dt.date, last: dt.date | None = None, raw: Club | None = None
) -> DataFrame:
    """Bill every day of [first, last] into the warehouse; return the statuses.

    Another run for the same days bills members who could not be billed before
    and now can. Tables that the warehouse does not hold yet are read from `raw`.
    """
    wh = open_books(spark, root, raw)
    return billing.statuses(_bill(wh, "billing", billing.billing_plan, raw, first, last or first), with_date=True)


def run_catch_up(spark: SparkSession, root: str, first: dt.date, last: dt.date, raw: Club | None = None) -> DataFrame:
    """Bill the renewals missed in [first, last] into the warehouse; return the plan.

    Transactions carry their due date, charges the date `last`. A restart
    finishes the plan that a stop left incomplete, without a second bill; after
    that, only renewals that are still missed are billed. Tables that the
    warehouse does not hold yet are read from `raw`.
    """
    return _bill(open_books(spark, root, raw), "catch-up", billing.catch_up_plan, raw, first, last, charged_on=last)

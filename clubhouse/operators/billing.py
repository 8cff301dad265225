"""The billing run as one plan: who is billed, who is rejected, and the new rows.

For each member due on a day the run decides a status, checked in order:

1. `already_billed`: the member already has a transaction dated that day
   (so a second run adds nothing);
2. `no_payment_method`: routing finds no usable account;
3. `expired_card`: the routed card expires on or before the day;
4. `billed`: one new Pending transaction and one charge of the plan price.

New keys continue after the greatest existing `tran_id` and `charge_id`,
ranked by day, then method (card, bank, online), then member id.

A range of days is billed by the same plan. A day's bills are dated that
day, so they cannot change any later day's statuses; only the key counters
carry over, and one consecutive numbering over (day, method, member) gives
exactly the keys a day-by-day run would. Candidate days are generated per
member (at most one per month in the range, since the day of month must
match), so the plan never crosses members with days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import club_date, coin, member_key, month_distance
from clubhouse.operators import renewals as rn
from clubhouse.operators.identity import max_key, number_rows
from clubhouse.sources.club import checkpoint_root, table_location

Tables = Mapping[str, DataFrame]

def due_on_days(db: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """(billing_date, member columns, _mk) for members due on each day (literal rule)."""
    m = db["members"].select(
        "member_id", club_date("join_date").alias("join_date"), "subscription_level", "is_current"
    ).where(
        F.col("is_current")
        & F.col("subscription_level").isin(1, 2, 3, 4)
        & (F.col("join_date") <= F.lit(last))
    )
    months = F.sequence(
        F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month"), F.expr("INTERVAL 1 MONTH")
    )
    cand = m.withColumn("_month", F.explode(months)).withColumn(
        "billing_date", F.date_add("_month", F.dayofmonth("join_date") - 1)
    )
    d = F.col("billing_date")
    level, joined = F.col("subscription_level"), F.col("join_date")
    same_month = F.month(joined) == F.month(d)
    month_gap = F.month(d) - F.month(joined)
    same_parity = F.pmod(F.year(joined), F.lit(2)) == F.pmod(F.year(d), F.lit(2))
    rule = (
        (level == rn.MONTHLY)
        | ((level == rn.QUARTERLY) & month_gap.isin(3, 6, 9))
        | ((level == rn.YEARLY) & same_month)
        | ((level == rn.TWO_YEAR) & same_month & same_parity)
    )
    return (
        cand.where(
            (F.month(d) == F.month("_month"))  # the join day exists in this month
            & d.between(F.lit(first), F.lit(last))
            & (joined <= d)
            & rule
        )
        .select("billing_date", "member_id", "subscription_level", member_key("member_id").alias("_mk"))
    )


def _status(already: Column) -> Column:
    return (
        F.when(already, F.lit("already_billed"))
        .when(F.col("method") == "none", F.lit("no_payment_method"))
        .when(
            (F.col("method") == "card") & (F.col("card_expiration") <= F.col("billing_date")),
            F.lit("expired_card"),
        )
        .otherwise(F.lit("billed"))
    )


def billing_plan(db: Tables, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Every (billing_date, due member) with status, routing and new keys.

    The result is checkpointed (key numbering materialises it), so the
    transactions and charges projected from it agree even after a lost
    executor.
    """
    last = last or first
    if last < first:
        raise ValueError(f"billing range ends ({last}) before it starts ({first})")
    due = due_on_days(db, first, last)
    members = due.select("_mk", "member_id", "subscription_level").dropDuplicates(["_mk"])
    routed = rn.routed_members(db, members).drop("member_id")
    billed_days = (
        db["member_transactions"]
        .where(F.col("transaction_date").between(F.lit(first), F.lit(last)))
        .select(member_key("member_id").alias("_mk"), F.col("transaction_date").alias("billing_date"))
        .distinct()
        .withColumn("_already", F.lit(True))
    )
    plan = (
        due.join(routed, "_mk")
        .join(billed_days, ["_mk", "billing_date"], "left")
        .withColumn("status", _status(F.col("_already").isNotNull()))
        .withColumn(
            "_method_rank",
            F.coalesce(
                *[F.when(F.col("method") == m, F.lit(r)) for m, r in rn.METHOD_ORDER.items()],
                F.lit(len(rn.METHOD_ORDER) + 1),
            ),
        )
        .withColumn("_later", (F.col("status") != "billed").cast("int"))
        .drop("_already")
    )
    max_tran = max_key(db["member_transactions"], "tran_id", table_location(db, "member_transactions"))
    max_charge = max_key(db["account_charges"], "charge_id", table_location(db, "account_charges"))
    numbered = number_rows(
        plan, ["_later", "billing_date", "_method_rank", "member_id"], name="_seq"
    )
    billed = F.col("status") == "billed"
    return numbered.select(
        "billing_date", "member_id", "status", "method", "account_identification",
        "plan_price", "card_expiration",
        F.when(billed, F.lit(max_tran) + F.col("_seq")).alias("tran_id"),
        F.when(billed, F.lit(max_charge) + F.col("_seq")).alias("charge_id"),
    )


def missed_renewals(db: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """(billing_date, member_id, subscription_level, _mk): calendar due dates in the range that were never billed.

    A due date counts as billed by any transaction before the member's next one.
    """
    period = F.lit(None).cast("int")
    for plan, months in rn.PERIOD_MONTHS.items():
        period = F.when(F.col("subscription_level") == plan, F.lit(months)).otherwise(period)
    joined = F.col("join_date")
    periods_to = lambda day: F.floor(month_distance(F.lit(day), joined) / F.col("_period")).cast("int")
    due = (
        db["members"].select(
            "member_id", member_key("member_id").alias("_mk"), club_date("join_date").alias("join_date"),
            "subscription_level", period.alias("_period"), "is_current",
        )
        .where(F.col("is_current") & F.col("_period").isNotNull() & (joined <= F.lit(last)) & F.lit(first <= last))
        .dropDuplicates(["_mk"])
        .withColumn("_n", F.explode(F.sequence(F.greatest(periods_to(first), F.lit(0)), F.greatest(periods_to(last), F.lit(0)))))
        .withColumn("billing_date", F.add_months(joined, F.col("_n") * F.col("_period")))
        .withColumn("_next", F.add_months(joined, (F.col("_n") + 1) * F.col("_period")))
        .where(F.col("billing_date").between(F.lit(first), F.lit(last)))
    )
    # One row per member and day, so that a member with very many transactions stays small.
    billed = (
        db["member_transactions"].where(F.col("transaction_date") >= F.lit(first))
        .select(member_key("member_id").alias("_bk"), "transaction_date").distinct()
    )
    within = (F.col("transaction_date") >= F.col("billing_date")) & (F.col("transaction_date") < F.col("_next"))
    return due.join(billed, (F.col("_mk") == F.col("_bk")) & within, "left_anti").select(
        "billing_date", "member_id", "subscription_level", "_mk"
    )


def catch_up_plan(db: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Every missed renewal of [first, last] with its status, account and new keys, as in `billing_plan`.

    Cards must be valid after `last`, the day on which they are charged. A
    reversed range gives no rows.
    """
    checkpoint_root(db["members"].sparkSession)
    missed = missed_renewals(db, first, last).checkpoint()
    routed = rn.routed_members(db, missed.drop("billing_date").dropDuplicates(["_mk"])).drop("member_id")
    status = (
        F.when(F.col("method") == "none", "no_payment_method")
        .when((F.col("method") == "card") & (F.col("card_expiration") <= F.lit(last)), "expired_card")
        .otherwise("billed")
    )
    plan = missed.drop("subscription_level").join(routed, "_mk").withColumn("status", status)
    billed = F.col("status") == "billed"
    numbered = number_rows(
        plan.withColumn("_later", (~billed).cast("int")), ["_later", "billing_date", "member_id"], name="_seq"
    )
    keys = {
        key: F.when(billed, F.lit(max_key(db[table], key, table_location(db, table))) + F.col("_seq"))
        for key, table in (("tran_id", "member_transactions"), ("charge_id", "account_charges"))
    }
    return numbered.withColumns(keys).select(
        "billing_date", "member_id", "status", "method", "account_identification", "plan_price", "card_expiration",
        "tran_id", "charge_id",
    )


def statuses(plan: DataFrame, with_date: bool = False) -> DataFrame:
    cols = ["member_id", "status", "tran_id", "charge_id"]
    return plan.select(*(["billing_date"] if with_date else []), *cols)


def new_transactions(plan: DataFrame) -> DataFrame:
    """member_transactions rows for the billed members of a plan."""
    return plan.where(F.col("status") == "billed").select(
        "tran_id",
        F.col("billing_date").alias("transaction_date"),
        "member_id",
        F.lit("Pending").alias("result"),
    )


def new_charges(plan: DataFrame, outcome: Column | None = None) -> DataFrame:
    """account_charges rows (one per new transaction) for a plan.

    `outcome` decides `success`; by default a repeatable coin on member id
    and date stands in for the gateway's answer.
    """
    outcome = outcome if outcome is not None else coin("member_id", "billing_date")
    return plan.where(F.col("status") == "billed").select(
        "charge_id",
        "tran_id",
        F.col("billing_date").alias("charge_date"),
        F.col("plan_price").alias("charge_total"),
        "account_identification",
        outcome.alias("success"),
    )


def bill_renewals(db: Tables, as_of: dt.date) -> DataFrame:
    """Status of every member due on `as_of`: billed, or why not."""
    return statuses(billing_plan(db, as_of))


def bill_transactions(db: Tables, as_of: dt.date) -> DataFrame:
    return new_transactions(billing_plan(db, as_of))


def bill_charges(db: Tables, as_of: dt.date, outcome: Column | None = None) -> DataFrame:
    """New charge rows of the run; `outcome` (a Column over the plan) decides success."""
    return new_charges(billing_plan(db, as_of), outcome)


def daily_billing_backfill(db: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Statuses for every day of [first, last], keys continuing across days."""
    return statuses(billing_plan(db, first, last), with_date=True)


# ---------------------------------------------------------------- SQL twins

_BILLING = (
    "WITH "
    + rn._DUE_LITERAL.replace("$levels", "(1, 2, 3, 4)")
    + ", "
    + rn._ROUTED
    + f""",
already AS (SELECT DISTINCT {q.mkey('member_id')} AS mk FROM member_transactions
            WHERE transaction_date = $as_of),
status AS (
  SELECT r.*, CASE WHEN a.mk IS NOT NULL THEN 'already_billed'
                   WHEN r.method = 'none' THEN 'no_payment_method'
                   WHEN r.method = 'card' AND r.card_expiration <= $as_of THEN 'expired_card'
                   ELSE 'billed' END AS status
  FROM routed r LEFT JOIN already a ON a.mk = r.mk),
ranked AS (
  SELECT s.*, CASE WHEN status = 'billed' THEN row_number() OVER (
                ORDER BY status <> 'billed',
                         CASE method WHEN 'card' THEN 1 WHEN 'bank' THEN 2 ELSE 3 END,
                         member_id) END AS seq
  FROM status s),
keyed AS (
  SELECT *, (SELECT coalesce(max(tran_id), 0) FROM member_transactions) + seq AS tran_id,
            (SELECT coalesce(max(charge_id), 0) FROM account_charges) + seq AS charge_id
  FROM ranked)
"""
)

BILL_RENEWALS_SQL = _BILLING + "SELECT member_id, status, tran_id, charge_id FROM keyed"

BILL_TRANSACTIONS_SQL = _BILLING + """
SELECT tran_id, $as_of AS transaction_date, member_id, 'Pending' AS result
FROM keyed WHERE status = 'billed'
"""

BILL_CHARGES_SQL = _BILLING + """
SELECT charge_id, tran_id, $as_of AS charge_date, plan_price AS charge_total,
       account_identification,
       substr(md5(member_id || strftime($as_of, '%Y-%m-%d')), 1, 1) IN
         ('0', '1', '2', '3', '4', '5', '6', '7') AS success
FROM keyed WHERE status = 'billed'
"""


# ---------------------------------------------------------------- forecast


def member_success_rates(db: Tables, prior_successes: float = 1.0, prior_failures: float = 1.0) -> DataFrame:
    """Per member (`_mk`): smoothed share of successful charge attempts."""
    tx = db["member_transactions"].select("tran_id", member_key("member_id").alias("_mk"))
    attempts = db["account_charges"].select("tran_id", "charge_id", "success").dropDuplicates(
        ["tran_id", "charge_id"]
    )
    return (
        attempts.join(tx, "tran_id")
        .groupBy("_mk")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count(F.when(F.col("success"), 1)).alias("_ok"),
        )
        .select(
            "_mk",
            ((F.col("_ok") + prior_successes) / (F.col("_n") + prior_successes + prior_failures)).alias(
                "success_rate"
            ),
        )
    )


def renewal_forecast(db: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """Expected billing per day of [first, last] under the renewal rules.

    Per day: members due, members billable (a usable account, card not
    expired by that day), the nominal amount (plan prices of all due
    members), and the expected amount: plan price x the member's smoothed
    historical success rate, for billable members.
    """
    due = due_on_days(db, first, last)
    members = due.select("_mk", "member_id", "subscription_level").dropDuplicates(["_mk"])
    routed = rn.routed_members(db, members).drop("member_id")
    prior = 0.5
    plan = (
        due.join(routed, "_mk")
        .join(member_success_rates(db), "_mk", "left")
        .withColumn(
            "_billable",
            (F.col("method") != "none")
            & ~((F.col("method") == "card") & (F.col("card_expiration") <= F.col("billing_date"))),
        )
    )
    expected = F.when(
        F.col("_billable"), F.col("plan_price").cast("double") * F.coalesce("success_rate", F.lit(prior))
    ).otherwise(F.lit(0.0))
    return plan.groupBy("billing_date").agg(
        F.count(F.lit(1)).alias("due_members"),
        F.count(F.when(F.col("_billable"), 1)).alias("billable_members"),
        F.sum("plan_price").alias("nominal_amount"),
        F.round(F.sum(expected), 4).alias("expected_amount"),
    )

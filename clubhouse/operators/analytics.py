"""Operational analytics over billing, payment accounts and attendance.

Conventions shared with the reports: member ids compare trimmed and
upper-cased, coded results ignoring case and surrounding spaces, repeated
charge sends count once per charge_id.

Skew: the house account owns a tenth of all transactions and the house card
a tenth of all charges, and some events draw a large share of attendance.
Every job here aggregates before it joins on such a key (for example income
is summed per (month, member) before the member's plan is looked up), so a
hot key reaches a join as a handful of pre-aggregated rows, never as a
third of the table in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import (
    FAILED_RESULTS,
    club_date,
    fill_months,
    in_codes,
    is_code,
    member_key,
    month_distance,
    month_start,
)
from clubhouse.operators import renewals as rn
from clubhouse.operators.reports import distinct_attendance, event_lookup
from clubhouse.sources.club import checkpoint_root

Tables = Mapping[str, DataFrame]


def _members(db: Tables, *cols: str) -> DataFrame:
    return db["members"].select(member_key("member_id").alias("_mk"), *cols)


def unique_charges(db: Tables, *cols: str) -> DataFrame:
    """Charges once per charge_id (repeated sends are exact copies)."""
    return db["account_charges"].select("charge_id", *cols).dropDuplicates(["charge_id"])


def counted_payments(db: Tables) -> DataFrame:
    """Successful charges of Approved transactions, once per charge.

    Columns: _mk (the transaction's member), tran_id, charge_id,
    charge_date, charge_total, transaction_date.
    """
    tx = db["member_transactions"].where(is_code("result", "approved")).select(
        "tran_id", member_key("member_id").alias("_mk"), "transaction_date"
    )
    ch = db["account_charges"].where(F.col("success")).select(
        "tran_id", "charge_id", "charge_date", "charge_total"
    )
    return ch.join(tx, "tran_id").dropDuplicates(["tran_id", "charge_id"])


def _per_transaction(db: Tables) -> DataFrame:
    """Per tran_id with charges: attempts and successes over distinct charge_ids."""
    ch = db["account_charges"].select("tran_id", "charge_id", "success").distinct()
    return ch.groupBy("tran_id").agg(
        F.count_distinct("charge_id").alias("attempts"),
        F.count_distinct(F.when(F.col("success"), F.col("charge_id"))).alias("successes"),
    )


# ---------------------------------------------------------------- billing health


def result_charge_mismatch(db: Tables) -> DataFrame:
    """Transactions whose result disagrees with their charges."""
    tx = db["member_transactions"].select("tran_id", "result")
    joined = tx.join(_per_transaction(db), "tran_id")
    issue = (
        F.when(is_code("result", "approved") & (F.col("successes") == 0), F.lit("approved_without_success"))
        .when(in_codes("result", FAILED_RESULTS) & (F.col("successes") > 0), F.lit("failed_with_success"))
    )
    return joined.select("tran_id", "result", "successes", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


RESULT_CHARGE_MISMATCH_SQL = """
WITH per AS (SELECT tran_id, count(DISTINCT charge_id) AS attempts,
                    count(DISTINCT CASE WHEN success THEN charge_id END) AS successes
             FROM account_charges GROUP BY tran_id)
SELECT * FROM (
  SELECT t.tran_id, t.result, p.successes,
         CASE WHEN lower(trim(t.result)) = 'approved' AND p.successes = 0
                THEN 'approved_without_success'
              WHEN lower(trim(t.result)) IN ('declined', 'invalid card', 'invalid account')
                   AND p.successes > 0 THEN 'failed_with_success' END AS issue
  FROM member_transactions t JOIN per p ON p.tran_id = t.tran_id)
WHERE issue IS NOT NULL
"""


def double_billed_members(db: Tables) -> DataFrame:
    """Members with more than one transaction on one date, with the ids."""
    tx = db["member_transactions"].select(
        member_key("member_id").alias("member_id"), "transaction_date", "tran_id"
    )
    return (
        tx.groupBy("member_id", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sort_array(F.collect_list("tran_id")).alias("tran_ids"),
        )
        .where(F.col("transactions") >= 2)
    )


DOUBLE_BILLED_MEMBERS_SQL = """
SELECT upper(trim(member_id)) AS member_id, transaction_date, count(*) AS transactions,
       list_sort(list(tran_id)) AS tran_ids
FROM member_transactions GROUP BY 1, 2 HAVING count(*) >= 2
"""


def charge_retry_profile(db: Tables) -> DataFrame:
    """How many attempts transactions take, and how often each count succeeds."""
    per = db["member_transactions"].select("tran_id").join(_per_transaction(db), "tran_id", "left")
    attempts = F.coalesce("attempts", F.lit(0)).alias("attempts")
    return (
        per.select(attempts, (F.coalesce("successes", F.lit(0)) > 0).alias("ok"))
        .groupBy("attempts")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count(F.when(F.col("ok"), 1)).alias("succeeded"),
        )
    )


CHARGE_RETRY_PROFILE_SQL = """
WITH per AS (SELECT tran_id, count(DISTINCT charge_id) AS attempts,
                    count(DISTINCT CASE WHEN success THEN charge_id END) AS successes
             FROM account_charges GROUP BY tran_id)
SELECT coalesce(p.attempts, 0) AS attempts, count(*) AS transactions,
       count(CASE WHEN coalesce(p.successes, 0) > 0 THEN 1 END) AS succeeded
FROM member_transactions t LEFT JOIN per p ON p.tran_id = t.tran_id
GROUP BY 1
"""


def pending_aging(db: Tables, as_of: dt.date, min_days: int = 7) -> DataFrame:
    """Pending transactions at least `min_days` old, with their attempts so far."""
    cutoff = as_of - dt.timedelta(days=min_days)
    tx = db["member_transactions"].where(
        (F.col("transaction_date") <= F.lit(cutoff)) & is_code("result", "pending")
    ).select("tran_id", "member_id", "transaction_date")
    return tx.join(_per_transaction(db), "tran_id", "left").select(
        "tran_id", "member_id", "transaction_date",
        F.datediff(F.lit(as_of), "transaction_date").alias("age_days"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("successes", F.lit(0)).alias("successes"),
    )


PENDING_AGING_SQL = """
WITH per AS (SELECT tran_id, count(DISTINCT charge_id) AS attempts,
                    count(DISTINCT CASE WHEN success THEN charge_id END) AS successes
             FROM account_charges GROUP BY tran_id)
SELECT t.tran_id, t.member_id, t.transaction_date,
       CAST($as_of - t.transaction_date AS INTEGER) AS age_days,
       coalesce(p.attempts, 0) AS attempts, coalesce(p.successes, 0) AS successes
FROM member_transactions t LEFT JOIN per p ON p.tran_id = t.tran_id
WHERE lower(trim(t.result)) = 'pending' AND t.transaction_date <= $cutoff
"""


def failed_billings(db: Tables, as_of: dt.date, days: int = 30) -> DataFrame:
    """The failed transaction of each current member whose latest billing (in the window) failed and is unfixed.

    A member's latest transaction on or before `as_of` lies in the window
    exactly when they have any transaction in it, so only the window is read.
    """
    start = as_of - dt.timedelta(days=days)
    tx = db["member_transactions"].where(
        (F.col("transaction_date") > F.lit(start)) & (F.col("transaction_date") <= F.lit(as_of))
    ).select(member_key("member_id").alias("_mk"), "tran_id", "transaction_date", "result")
    failed = in_codes("result", FAILED_RESULTS)
    # Two aggregations, no join: per (member, day), then the member's latest day.
    per_day = tx.groupBy("_mk", "transaction_date").agg(
        F.max(is_code("result", "approved").cast("int")).alias("_approved"),
        F.max(F.when(failed, F.struct("tran_id", "result"))).alias("_failed"),
    )
    last_day = per_day.groupBy("_mk").agg(
        F.max_by(F.struct("transaction_date", "_approved", "_failed"), "transaction_date").alias("_d")
    ).select("_mk", "_d.*")
    current = db["members"].where(F.col("is_current")).select(
        member_key("member_id").alias("_mk"), "member_id"
    )
    return (
        last_day.where((F.col("_approved") == 0) & F.col("_failed").isNotNull())
        .join(current, "_mk")
        .select("member_id", "_mk", "transaction_date", "_failed.tran_id", "_failed.result")
    )


def dunning_list(db: Tables, as_of: dt.date, days: int = 30) -> DataFrame:
    """Current members whose latest billing (in the window) failed and is unfixed."""
    return failed_billings(db, as_of, days).select(
        "member_id", F.col("transaction_date").alias("last_failure"), "result"
    )


DUNNING_LIST_SQL = """
WITH tx AS (SELECT upper(trim(member_id)) AS mk, tran_id, transaction_date, result
            FROM member_transactions
            WHERE transaction_date > $start AND transaction_date <= $as_of),
latest AS (SELECT mk, max(transaction_date) AS d FROM tx GROUP BY mk),
last_day AS (
  SELECT tx.mk, tx.transaction_date,
         max(CASE WHEN lower(trim(result)) = 'approved' THEN 1 ELSE 0 END) AS approved,
         arg_max(result, CASE WHEN lower(trim(result)) IN ('declined', 'invalid card',
                 'invalid account') THEN tran_id END) AS result
  FROM tx JOIN latest l ON l.mk = tx.mk AND l.d = tx.transaction_date
  GROUP BY 1, 2)
SELECT m.member_id, d.transaction_date AS last_failure, d.result
FROM last_day d JOIN members m ON upper(trim(m.member_id)) = d.mk
WHERE m.is_current AND d.approved = 0 AND d.result IS NOT NULL
"""


# ---------------------------------------------------------------- payments


def member_lifetime_value(db: Tables) -> DataFrame:
    """Total paid per member over all time, with first and last payment dates."""
    per = counted_payments(db).groupBy("_mk").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("charge_total").alias("total_paid"),
        F.min("charge_date").alias("first_paid"),
        F.max("charge_date").alias("last_paid"),
    )
    return _members(db, "member_id").join(per, "_mk", "left").select(
        "member_id",
        F.coalesce("payments", F.lit(0)).alias("payments"),
        F.coalesce("total_paid", F.lit(0).cast("decimal(29,4)")).alias("total_paid"),
        "first_paid",
        "last_paid",
    )


_COUNTED_SQL = """
counted AS (
  SELECT DISTINCT c.charge_id, c.tran_id, c.charge_date, c.charge_total,
         upper(trim(t.member_id)) AS mk, t.transaction_date
  FROM account_charges c JOIN member_transactions t ON t.tran_id = c.tran_id
  WHERE c.success AND lower(trim(t.result)) = 'approved')
"""

MEMBER_LIFETIME_VALUE_SQL = f"""
WITH {_COUNTED_SQL},
per AS (SELECT mk, count(*) AS payments, sum(charge_total) AS total_paid,
               min(charge_date) AS first_paid, max(charge_date) AS last_paid
        FROM counted GROUP BY mk)
SELECT m.member_id, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.total_paid, 0) AS DECIMAL(29,4)) AS total_paid, p.first_paid, p.last_paid
FROM members m LEFT JOIN per p ON p.mk = upper(trim(m.member_id))
"""


def revenue_by_plan_month(db: Tables) -> DataFrame:
    """Income per month of the transaction date and plan of the paying member."""
    per_member = (
        counted_payments(db)
        .groupBy(month_start("transaction_date").alias("month"), "_mk")
        .agg(F.sum("charge_total").alias("income"), F.count(F.lit(1)).alias("charges"))
    )
    plans = _members(db, "subscription_level")
    return (
        per_member.join(plans, "_mk", "left")
        .groupBy("month", "subscription_level")
        .agg(F.sum("income").cast("decimal(29,4)").alias("income"), F.sum("charges").alias("charges"))
    )


REVENUE_BY_PLAN_MONTH_SQL = f"""
WITH {_COUNTED_SQL}
SELECT {q.month_start('c.transaction_date')} AS month, m.subscription_level,
       CAST(sum(c.charge_total) AS DECIMAL(29,4)) AS income, count(DISTINCT c.charge_id) AS charges
FROM counted c LEFT JOIN members m ON upper(trim(m.member_id)) = c.mk
GROUP BY 1, 2
"""


def earned_income(db: Tables) -> DataFrame:
    """Income earned per month when payments are spread over the months their plan covers.

    `deferred` is what was received but not yet earned by the end of the month.
    Payments of one month, plan and amount are spread together.
    """
    amounts = (
        counted_payments(db)
        .groupBy(month_start("transaction_date").alias("month"), "_mk", "charge_total")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    plans = _members(db, "subscription_level").groupBy("_mk").agg(F.min("subscription_level").alias("plan"))
    covered = F.expr("CASE plan WHEN 1 THEN 24 WHEN 2 THEN 12 WHEN 3 THEN 3 ELSE 1 END")
    payments = amounts.join(plans, "_mk", "left").groupBy("month", "charge_total", covered.alias("months")).agg(
        F.sum("n").alias("n")
    )
    earned_by = lambda k: F.round(F.col("charge_total") * k / F.col("months"), 4)
    money = lambda c: F.sum(c).cast("decimal(29,4)")
    k = F.col("k")
    monthly = (
        payments.withColumn("k", F.explode(F.sequence(F.lit(1), "months")))
        .groupBy(F.add_months("month", k - 1).alias("month"))
        .agg(
            money(F.when(k == 1, F.col("charge_total") * F.col("n")).otherwise(0)).alias("received"),
            money((earned_by(k) - earned_by(k - 1)) * F.col("n")).alias("earned"),
        )
    )
    # one row a month, so a single-partition window stays small
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return fill_months(monthly).select(
        "month", "received", "earned",
        F.sum(F.col("received") - F.col("earned")).over(so_far).cast("decimal(29,4)").alias("deferred"),
    )


EARNED_INCOME_SQL = f"""
WITH {_COUNTED_SQL},
plans AS (SELECT {q.mkey('member_id')} AS mk, min(subscription_level) AS plan FROM members GROUP BY 1),
payments AS (
  SELECT {q.month_start('transaction_date')} AS month, CAST(charge_total * 10000 AS HUGEINT) AS units,
         CASE plan WHEN 1 THEN 24 WHEN 2 THEN 12 WHEN 3 THEN 3 ELSE 1 END AS months
  FROM counted c LEFT JOIN plans p ON p.mk = c.mk),
spread AS (SELECT *, unnest(range(1, months + 1)) AS k FROM payments),
shares AS (
  SELECT CAST(month + to_months(CAST(k - 1 AS INTEGER)) AS DATE) AS month, CASE k WHEN 1 THEN units ELSE 0 END AS received,
         sign(units) * ((2 * abs(units) * k + months) // (2 * months)
                        - (2 * abs(units) * (k - 1) + months) // (2 * months)) AS earned
  FROM spread),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM shares),
monthly AS (
  SELECT m.month, coalesce(sum(received), 0) AS received, coalesce(sum(earned), 0) AS earned
  FROM months m LEFT JOIN shares s ON s.month = m.month GROUP BY m.month)
SELECT month, CAST(CAST(received AS DECIMAL(29,4)) * 0.0001 AS DECIMAL(29,4)) AS received,
       CAST(CAST(earned AS DECIMAL(29,4)) * 0.0001 AS DECIMAL(29,4)) AS earned,
       CAST(CAST(sum(received - earned) OVER (ORDER BY month) AS DECIMAL(29,4)) * 0.0001 AS DECIMAL(29,4)) AS deferred
FROM monthly
"""


def cohort_retention(db: Tables) -> DataFrame:
    """Per join-month cohort and month offset, members who paid in that month."""
    active = counted_payments(db).select("_mk", month_start("charge_date").alias("paid_month")).distinct()
    cohorts = _members(db, month_start(club_date("join_date")).alias("cohort_month")).where(
        F.col("cohort_month").isNotNull()
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(cohorts, "_mk")
        .groupBy("cohort_month", month_distance("paid_month", "cohort_month").alias("months_since_join"))
        .agg(F.count_distinct("_mk").alias("active_members"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_join", "active_members", "cohort_size"
    )


COHORT_RETENTION_SQL = f"""
WITH {_COUNTED_SQL},
cohorts AS (SELECT upper(trim(member_id)) AS mk,
                   {q.month_start(q.club_date('join_date'))} AS cohort_month
            FROM members WHERE {q.club_date('join_date')} IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (SELECT DISTINCT mk, {q.month_start('charge_date')} AS paid_month FROM counted)
SELECT c.cohort_month,
       CAST({q.month_index('a.paid_month')} - {q.month_index('c.cohort_month')} AS INTEGER)
         AS months_since_join,
       count(DISTINCT a.mk) AS active_members, s.cohort_size
FROM active a JOIN cohorts c ON c.mk = a.mk JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, 2, s.cohort_size
"""


def decline_rate_by_card_type(db: Tables) -> DataFrame:
    """Share of failed attempts per card brand (a number on two brands counts for both)."""
    per_number = (
        unique_charges(db, "account_identification", "success")
        .groupBy(F.rtrim("account_identification").alias("_num"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(~F.col("success"), 1)).alias("failures"),
        )
    )
    brands = db["card_payment"].select(F.rtrim("card_number").alias("_num"), "card_type").distinct()
    return (
        per_number.join(brands, "_num")
        .groupBy("card_type")
        .agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
        .select(
            "card_type", "attempts", "failures",
            (F.col("failures") / F.col("attempts")).alias("failure_rate"),
        )
    )


DECLINE_RATE_BY_CARD_TYPE_SQL = """
WITH ch AS (SELECT DISTINCT charge_id, rtrim(account_identification) AS num, success
            FROM account_charges),
brands AS (SELECT DISTINCT rtrim(card_number) AS num, card_type FROM card_payment)
SELECT b.card_type, count(*) AS attempts, count(CASE WHEN NOT ch.success THEN 1 END) AS failures,
       count(CASE WHEN NOT ch.success THEN 1 END) / count(*) AS failure_rate
FROM ch JOIN brands b ON b.num = ch.num GROUP BY b.card_type
"""


def duplicate_successful_charges(db: Tables) -> DataFrame:
    """Several successful charges to one account, for one amount, on one day."""
    successful = {"account_charges": db["account_charges"].where(F.col("success"))}
    ok = unique_charges(successful, "account_identification", "charge_date", "charge_total")
    return (
        ok.groupBy(
            F.rtrim("account_identification").alias("account_identification"),
            "charge_date",
            "charge_total",
        )
        .agg(F.count(F.lit(1)).alias("charges"), F.min("charge_id").alias("first_charge_id"))
        .where(F.col("charges") >= 2)
    )


DUPLICATE_SUCCESSFUL_CHARGES_SQL = """
SELECT rtrim(account_identification) AS account_identification, charge_date, charge_total,
       count(DISTINCT charge_id) AS charges, min(charge_id) AS first_charge_id
FROM account_charges WHERE success
GROUP BY 1, 2, 3 HAVING count(DISTINCT charge_id) >= 2
"""


def top_accounts_by_charges(db: Tables, k: int = 10) -> DataFrame:
    """The k accounts with the most charge attempts (distributed top-k)."""
    if k < 0:
        raise ValueError(f"k must not be negative, not {k}")
    checkpoint_root(db["account_charges"].sparkSession)
    # Counted once and kept: the total and the top k both come from these counts.
    per = unique_charges(db, "account_identification").groupBy(
        F.rtrim("account_identification").alias("account_identification")
    ).agg(F.count(F.lit(1)).alias("attempts")).checkpoint()
    total = per.agg(F.sum("attempts")).first()[0] or 0
    top = per.orderBy(F.col("attempts").desc(), F.col("account_identification").asc()).limit(k)
    return _ranked(top, ["attempts"], ["account_identification"]).select(
        "rank", "account_identification", "attempts",
        (F.col("attempts") / F.lit(float(total) if total else None)).alias("share"),
    )


def _ranked(top: DataFrame, desc: list[str], asc: list[str]) -> DataFrame:
    """Rank rows of an already-limited top-k frame (at most k rows, one task)."""
    order = [F.col(c).desc() for c in desc] + [F.col(c).asc() for c in asc]
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


TOP_ACCOUNTS_BY_CHARGES_SQL = """
WITH per AS (SELECT rtrim(account_identification) AS account_identification,
                    count(DISTINCT charge_id) AS attempts
             FROM account_charges GROUP BY 1),
total AS (SELECT sum(attempts) AS n FROM per)
SELECT CAST(row_number() OVER (ORDER BY attempts DESC, account_identification) AS INTEGER) AS rank,
       account_identification, attempts, attempts / (SELECT n FROM total) AS share
FROM per ORDER BY attempts DESC, account_identification LIMIT $k
"""


# ---------------------------------------------------------------- accounts


def cards_expiring_soon(db: Tables, as_of: dt.date, days: int = 60) -> DataFrame:
    """Cards of current members expiring in (as_of, as_of + days]."""
    until = as_of + dt.timedelta(days=days)
    cards = db["card_payment"].where(
        (F.col("expiration_date") > F.lit(as_of)) & (F.col("expiration_date") <= F.lit(until))
    ).select("card_id", member_key("member_id").alias("_mk"), "card_type", "expiration_date")
    current = db["members"].where(F.col("is_current")).select(
        member_key("member_id").alias("_mk"), "member_id"
    )
    emails = db["member_email"].select(member_key("member_id").alias("_mk"), "email").where(
        F.col("_mk").isNotNull()
    )
    keyed = cards.join(current, "_mk")
    first_email = emails.join(keyed.select("_mk"), "_mk", "left_semi").groupBy("_mk").agg(
        F.min("email").alias("email")
    )
    return keyed.join(first_email, "_mk", "left").select(
        "card_id", "member_id", "card_type", "expiration_date", "email"
    )


CARDS_EXPIRING_SOON_SQL = """
SELECT c.card_id, m.member_id, c.card_type, c.expiration_date,
       (SELECT min(email) FROM member_email e
        WHERE upper(trim(e.member_id)) = upper(trim(m.member_id))) AS email
FROM card_payment c JOIN members m ON upper(trim(m.member_id)) = upper(trim(c.member_id))
WHERE m.is_current AND c.expiration_date > $as_of AND c.expiration_date <= $until
"""


def members_without_payment_method(db: Tables) -> DataFrame:
    """Current paid members with no card and no usable other account on file."""
    members = db["members"].where(
        F.col("is_current") & F.col("subscription_level").isin(1, 2, 3, 4)
    ).select("member_id", "subscription_level", member_key("member_id").alias("_mk"))
    cards = db["card_payment"].select(member_key("member_id").alias("_mk"))
    usable = db["other_payment"].where(
        (rn.is_bank("account_type") & F.col("account_number").isNotNull())
        | (rn.is_online("account_type") & F.col("account_email").isNotNull())
    ).select(member_key("member_id").alias("_mk"))
    return (
        members.join(cards, "_mk", "left_anti")
        .join(usable, "_mk", "left_anti")
        .select("member_id", "subscription_level")
    )


MEMBERS_WITHOUT_PAYMENT_METHOD_SQL = """
SELECT member_id, subscription_level FROM members m
WHERE is_current AND subscription_level IN (1, 2, 3, 4)
  AND upper(trim(member_id)) NOT IN (SELECT upper(trim(member_id)) FROM card_payment)
  AND upper(trim(member_id)) NOT IN (
    SELECT upper(trim(member_id)) FROM other_payment
    WHERE (lower(replace(account_type, ' ', '')) = 'bank' AND account_number IS NOT NULL)
       OR (lower(replace(account_type, ' ', '')) IN ('paypal', 'swipe', 'googlewallet')
           AND account_email IS NOT NULL))
"""


def email_case_collisions(db: Tables) -> DataFrame:
    """E-mail addresses stored more than once in different letter case."""
    return (
        db["member_email"]
        .groupBy(F.lower(F.trim("email")).alias("email_key"))
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.count_distinct(member_key("member_id")).alias("members"),
        )
        .where(F.col("spellings") >= 2)
    )


EMAIL_CASE_COLLISIONS_SQL = """
SELECT lower(trim(email)) AS email_key, count(*) AS spellings,
       count(DISTINCT upper(trim(member_id))) AS members
FROM member_email GROUP BY 1 HAVING count(*) >= 2
"""


def membership_by_plan(db: Tables) -> DataFrame:
    """Current and lapsed members per plan level, unknown levels included."""
    counts = db["members"].groupBy("subscription_level").agg(
        F.count(F.when(F.col("is_current"), 1)).alias("current"),
        F.count(F.when(~F.col("is_current"), 1)).alias("lapsed"),
    )
    plans = db["subscription_types"].select(F.col("sub_id").alias("subscription_level"), "sub_type")
    return counts.join(plans, "subscription_level", "left").select(
        "subscription_level", "sub_type", "current", "lapsed"
    )


MEMBERSHIP_BY_PLAN_SQL = """
SELECT m.subscription_level, s.sub_type,
       count(CASE WHEN m.is_current THEN 1 END) AS current,
       count(CASE WHEN NOT m.is_current THEN 1 END) AS lapsed
FROM members m LEFT JOIN subscription_types s ON s.sub_id = m.subscription_level
GROUP BY 1, 2
"""


def duplicate_member_candidates(db: Tables) -> DataFrame:
    """Pairs of members with the same first and last name and birth date.

    The pairs are the result itself: members are grouped on the blocking
    key (so only members sharing it ever meet), then paired within it.
    """
    keyed = db["members"].select(
        "member_id",
        F.lower(F.trim("first_name")).alias("_f"),
        F.lower(F.trim("last_name")).alias("_l"),
        club_date("birth_date").alias("_b"),
    ).where(F.col("_f").isNotNull() & F.col("_l").isNotNull() & F.col("_b").isNotNull())
    a = keyed.select(F.col("member_id").alias("member_a"), "_f", "_l", "_b")
    b = keyed.select(F.col("member_id").alias("member_b"), "_f", "_l", "_b")
    return a.join(b, ["_f", "_l", "_b"]).where(F.col("member_a") < F.col("member_b")).select(
        "member_a", "member_b"
    )


DUPLICATE_MEMBER_CANDIDATES_SQL = f"""
WITH k AS (SELECT member_id, lower(trim(first_name)) AS f, lower(trim(last_name)) AS l,
                  {q.club_date('birth_date')} AS b FROM members)
SELECT a.member_id AS member_a, b.member_id AS member_b
FROM k a JOIN k b ON a.f = b.f AND a.l = b.l AND a.b = b.b
WHERE a.member_id < b.member_id
"""


# ---------------------------------------------------------------- attendance


def staff_event_load(db: Tables) -> DataFrame:
    """Per staff member: events organised, their attendance, series administered."""
    events = db["club_events"].groupBy(F.col("organizer_id").alias("staff_id")).agg(
        F.count(F.lit(1)).alias("events")
    )
    per_event = distinct_attendance(db).groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    attendance = (
        db["club_events"].select("event_id", F.col("organizer_id").alias("staff_id"))
        .join(per_event, "event_id")
        .groupBy("staff_id")
        .agg(F.sum("n").alias("attendance"))
    )
    series = (
        db["club_events"].where(F.col("series").isNotNull())
        .select(F.col("series.admin_id").alias("staff_id"), F.col("series.series_id").alias("sid"))
        .groupBy("staff_id")
        .agg(F.count_distinct("sid").alias("series"))
    )
    staff = db["event_staff"].select("staff_id", "staff_type")
    return (
        staff.join(events, "staff_id", "left")
        .join(attendance, "staff_id", "left")
        .join(series, "staff_id", "left")
        .select(
            "staff_id", "staff_type",
            F.coalesce("events", F.lit(0)).alias("events"),
            F.coalesce("attendance", F.lit(0)).alias("attendance"),
            F.coalesce("series", F.lit(0)).alias("series"),
        )
    )


STAFF_EVENT_LOAD_SQL = """
WITH a AS (SELECT DISTINCT upper(trim(member_id)) AS mk, event_id FROM member_events),
ev AS (SELECT organizer_id AS staff_id, count(*) AS events FROM club_events GROUP BY 1),
att AS (SELECT e.organizer_id AS staff_id, count(*) AS attendance
        FROM a JOIN club_events e ON e.event_id = a.event_id GROUP BY 1),
se AS (SELECT series.admin_id AS staff_id, count(DISTINCT series.series_id) AS series
       FROM club_events WHERE series IS NOT NULL GROUP BY 1)
SELECT s.staff_id, s.staff_type, coalesce(ev.events, 0) AS events,
       coalesce(att.attendance, 0) AS attendance, coalesce(se.series, 0) AS series
FROM event_staff s LEFT JOIN ev ON ev.staff_id = s.staff_id
LEFT JOIN att ON att.staff_id = s.staff_id LEFT JOIN se ON se.staff_id = s.staff_id
"""


def series_summary(db: Tables) -> DataFrame:
    """Per lecture series: events, attendance and the span of its event dates."""
    ev = db["club_events"].where(F.col("series").isNotNull()).select(
        "event_id", "event_date",
        F.col("series.series_id").alias("series_id"),
        F.col("series.series_title").alias("series_title"),
    )
    per_event = distinct_attendance(db).groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        ev.join(per_event, "event_id", "left")
        .groupBy("series_id")
        .agg(
            F.max("series_title").alias("series_title"),
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("attendance"),
            F.min("event_date").alias("first_event"),
            F.max("event_date").alias("last_event"),
        )
    )


SERIES_SUMMARY_SQL = """
WITH a AS (SELECT event_id, count(DISTINCT upper(trim(member_id))) AS n
           FROM member_events GROUP BY 1)
SELECT e.series.series_id AS series_id, max(e.series.series_title) AS series_title,
       count(*) AS events, CAST(coalesce(sum(a.n), 0) AS BIGINT) AS attendance,
       min(e.event_date) AS first_event, max(e.event_date) AS last_event
FROM club_events e LEFT JOIN a ON a.event_id = e.event_id
WHERE e.series IS NOT NULL
GROUP BY 1
"""


def member_activity_summary(db: Tables) -> DataFrame:
    """One profile row per member: attendance and payments."""
    events = event_lookup(db, "event_date")
    attended = (
        distinct_attendance(db).join(events, "event_id")
        .groupBy(F.col("member_key").alias("_mk"))
        .agg(F.count(F.lit(1)).alias("events_attended"), F.max("event_date").alias("last_event"))
    )
    paid = counted_payments(db).groupBy("_mk").agg(
        F.count(F.lit(1)).alias("payments"), F.max("charge_date").alias("last_paid")
    )
    return (
        _members(db, "member_id", "is_current")
        .join(attended, "_mk", "left")
        .join(paid, "_mk", "left")
        .select(
            "member_id", "is_current",
            F.coalesce("events_attended", F.lit(0)).alias("events_attended"),
            "last_event",
            F.coalesce("payments", F.lit(0)).alias("payments"),
            "last_paid",
        )
    )


MEMBER_ACTIVITY_SUMMARY_SQL = f"""
WITH {_COUNTED_SQL},
att AS (SELECT a.mk, count(*) AS events_attended, max(e.event_date) AS last_event
        FROM (SELECT DISTINCT upper(trim(member_id)) AS mk, event_id FROM member_events) a
        JOIN club_events e ON e.event_id = a.event_id GROUP BY a.mk),
paid AS (SELECT mk, count(*) AS payments, max(charge_date) AS last_paid FROM counted GROUP BY mk)
SELECT m.member_id, m.is_current, coalesce(att.events_attended, 0) AS events_attended,
       att.last_event, coalesce(paid.payments, 0) AS payments, paid.last_paid
FROM members m LEFT JOIN att ON att.mk = upper(trim(m.member_id))
LEFT JOIN paid ON paid.mk = upper(trim(m.member_id))
"""


def attendance_before_join(db: Tables) -> DataFrame:
    """Attendance at events dated before the member's join date."""
    joined = db["members"].select(
        member_key("member_id").alias("member_key"), club_date("join_date").alias("join_date")
    ).where(F.col("join_date").isNotNull())
    events = event_lookup(db, "event_date")
    return (
        distinct_attendance(db)
        .join(events, "event_id")
        .join(joined, "member_key")
        .where(F.col("event_date") < F.col("join_date"))
        .select(
            F.col("member_key").alias("member_id"), "event_id", "event_date", "join_date",
            F.datediff("join_date", "event_date").alias("days_before"),
        )
    )


ATTENDANCE_BEFORE_JOIN_SQL = f"""
WITH a AS (SELECT DISTINCT upper(trim(member_id)) AS mk, event_id FROM member_events),
m AS (SELECT upper(trim(member_id)) AS mk, {q.club_date('join_date')} AS jd FROM members)
SELECT a.mk AS member_id, a.event_id, e.event_date, m.jd AS join_date,
       CAST(m.jd - e.event_date AS INTEGER) AS days_before
FROM a JOIN club_events e ON e.event_id = a.event_id JOIN m ON m.mk = a.mk
WHERE m.jd IS NOT NULL AND e.event_date < m.jd
"""


def top_events_by_attendance(db: Tables, k: int = 20) -> DataFrame:
    """The k best-attended known events of all time."""
    if k < 0:
        raise ValueError(f"k must not be negative, not {k}")
    counts = db["member_events"].groupBy("event_id").agg(
        F.count_distinct(member_key("member_id")).alias("attendance")
    )
    events = db["club_events"].select("event_id", "event_title", "event_date")
    top = (
        counts.join(events, "event_id")
        .orderBy(F.col("attendance").desc(), F.col("event_id").asc())
        .limit(k)
    )
    return _ranked(top, ["attendance"], ["event_id"]).select(
        "rank", "event_id", "event_title", "event_date", "attendance"
    )


TOP_EVENTS_BY_ATTENDANCE_SQL = """
WITH c AS (SELECT event_id, count(DISTINCT upper(trim(member_id))) AS attendance
           FROM member_events GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY c.attendance DESC, c.event_id) AS INTEGER) AS rank,
       e.event_id, e.event_title, e.event_date, c.attendance
FROM c JOIN club_events e ON e.event_id = c.event_id
ORDER BY c.attendance DESC, e.event_id LIMIT $k
"""


def series_retention(db: Tables) -> DataFrame:
    """Per lecture series: attendees, and those who came back to another of its events.

    A member returns when they attended at least two distinct events of the
    series; return_rate is returning / attendees.
    """
    events = db["club_events"].where(F.col("series").isNotNull()).select(
        "event_id", F.col("series.series_id").alias("series_id")
    )
    per_member = (
        distinct_attendance(db).join(events, "event_id")
        .groupBy("series_id", "member_key").agg(F.count(F.lit(1)).alias("_events"))
    )
    return per_member.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("attendees"),
        F.count(F.when(F.col("_events") >= 2, 1)).alias("returning"),
    ).select(
        "series_id", "attendees", "returning",
        (F.col("returning") / F.col("attendees")).alias("return_rate"),
    )


SERIES_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT upper(trim(member_id)) AS mk, event_id FROM member_events),
per AS (SELECT e.series.series_id AS series_id, a.mk, count(*) AS n
        FROM a JOIN club_events e ON e.event_id = a.event_id
        WHERE e.series IS NOT NULL GROUP BY 1, 2)
SELECT series_id, count(*) AS attendees, count(CASE WHEN n >= 2 THEN 1 END) AS returning,
       count(CASE WHEN n >= 2 THEN 1 END) / count(*) AS return_rate
FROM per GROUP BY series_id
"""


def failed_payment_recovery(db: Tables, days: int = 30) -> DataFrame:
    """Per month: failed billings, and how many the member made good within `days`.

    A failed billing is a transaction whose result is Declined, Invalid Card
    or Invalid Account. It is recovered when the same member (ids trimmed
    and upper-cased) has a successful charge dated in (d, d + days], d
    being the transaction date.

    Success dates are kept per member and `days`-long bucket (distinct
    days, so at most `days` dates per bucket), and each failure meets only
    its own bucket and the next one, tested with an array predicate: no
    member-wide window and no failure x success pairs.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    epoch = F.lit(dt.date(1970, 1, 1))
    tx = db["member_transactions"].select("tran_id", member_key("member_id").alias("_mk"))
    ok_days = (
        db["account_charges"].where(F.col("success")).select("tran_id", "charge_date")
        .join(tx, "tran_id")
        .select("_mk", "charge_date")
        .distinct()
    )
    buckets = ok_days.groupBy(
        "_mk", F.floor(F.datediff("charge_date", epoch) / days).alias("_b")
    ).agg(F.collect_set("charge_date").alias("_dates"))
    failed = db["member_transactions"].where(in_codes("result", FAILED_RESULTS)).select(
        "tran_id", member_key("member_id").alias("_mk"), "transaction_date",
        F.floor(F.datediff("transaction_date", epoch) / days).alias("_b"),
    )
    this = buckets.select("_mk", "_b", F.col("_dates").alias("_this"))
    after = buckets.select("_mk", (F.col("_b") - 1).alias("_b"), F.col("_dates").alias("_next"))
    d = F.col("transaction_date")

    def within(c):
        return (c > d) & (c <= F.date_add(d, days))

    recovered = F.coalesce(F.exists("_this", within), F.lit(False)) | F.coalesce(
        F.exists("_next", within), F.lit(False)
    )
    return (
        failed.join(this, ["_mk", "_b"], "left").join(after, ["_mk", "_b"], "left")
        .groupBy(month_start("transaction_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("failed"),
            F.count(F.when(recovered, 1)).alias("recovered"),
        )
        .select("month", "failed", "recovered", (F.col("recovered") / F.col("failed")).alias("recovery_rate"))
    )


FAILED_PAYMENT_RECOVERY_SQL = """
WITH ok AS (SELECT DISTINCT upper(trim(t.member_id)) AS mk, c.charge_date
            FROM account_charges c JOIN member_transactions t ON t.tran_id = c.tran_id
            WHERE c.success),
failed AS (SELECT tran_id, upper(trim(member_id)) AS mk, transaction_date FROM member_transactions
           WHERE lower(trim(result)) IN ('declined', 'invalid card', 'invalid account'))
SELECT CAST(date_trunc('month', f.transaction_date) AS DATE) AS month, count(*) AS failed,
       count(CASE WHEN EXISTS (SELECT 1 FROM ok WHERE ok.mk = f.mk
                                 AND ok.charge_date > f.transaction_date
                                 AND ok.charge_date <= f.transaction_date + $days) THEN 1 END)
         AS recovered,
       count(CASE WHEN EXISTS (SELECT 1 FROM ok WHERE ok.mk = f.mk
                                 AND ok.charge_date > f.transaction_date
                                 AND ok.charge_date <= f.transaction_date + $days) THEN 1 END)
         / count(*) AS recovery_rate
FROM failed f GROUP BY 1
"""

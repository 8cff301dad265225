"""Validated changes: what a write would do, and whether it may.

Each function returns the rows a change produces (or its violations) as a
DataFrame and writes nothing; `clubhouse.plans.changes` applies them to a
warehouse. A refused change is decided from one small action (does any
violation exist), never by pulling the batch to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import TRANSACTION_RESULTS, club_date, is_code, member_key
from clubhouse.operators.reports import PAID_MEMBER_COLUMNS, current_paid_members, paid_member_filter
from clubhouse.operators.sizing import measure
from clubhouse.sources.schema import TABLES

Tables = Mapping[str, DataFrame]


class RefusedChange(ValueError):
    """A change broke a rule and was not applied."""


# ---------------------------------------------------------------- charge batches


def received_on(charges: DataFrame, day: dt.date) -> DataFrame:
    return charges.where(F.to_date("received_at") == F.lit(day))


def received_before(charges: DataFrame, day: dt.date) -> DataFrame:
    return charges.where(F.col("received_at") < F.lit(dt.datetime.combine(day, dt.time())))


def _id_key(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def charge_batch_violations(db: Tables, batch: DataFrame, existing: DataFrame) -> DataFrame:
    """(charge_id, rule) for each batch row breaking a rule; the batch is distinct rows.

    A batch (one day of charges) is small next to the tables it is checked
    against. It is measured once and, when it fits, broadcast: the existing
    charges, transactions and accounts are then only filtered by the batch's
    keys as they are scanned, never shuffled.
    """
    cols = TABLES["account_charges"].columns
    batch, small = measure(
        batch.distinct().select(*cols, _id_key("account_identification").alias("_id"))
    )

    def keys(*names: str) -> DataFrame:
        side = batch.select(*names).distinct()
        return F.broadcast(side) if small else side

    repeated = batch.groupBy("charge_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    taken = existing.select("charge_id").join(keys("charge_id"), "charge_id", "left_semi").distinct()
    dup = batch.join(taken, "charge_id", "left_semi").unionByName(
        batch.join(repeated.select("charge_id"), "charge_id", "left_semi")
    ).select("charge_id", F.lit("duplicate_key").alias("rule"))
    known_tx = db["member_transactions"].select("tran_id").join(keys("tran_id"), "tran_id", "left_semi")
    unknown_tx = batch.join(known_tx, "tran_id", "left_anti").select(
        "charge_id", F.lit("unknown_transaction").alias("rule")
    )
    known = (
        db["card_payment"].select(_id_key("card_number").alias("_id"))
        .unionByName(db["other_payment"].select(_id_key("account_number").alias("_id")))
        .unionByName(db["other_payment"].select(_id_key("account_email").alias("_id")))
        .join(keys("_id"), "_id", "left_semi")
    )
    unknown_acct = batch.join(known, "_id", "left_anti").select(
        "charge_id", F.lit("unknown_account").alias("rule")
    )
    cards = db["card_payment"].select(_id_key("card_number").alias("_id"), "expiration_date").join(
        keys("_id"), "_id", "left_semi"
    )
    expired = batch.join(cards, "_id").where(F.col("expiration_date") <= F.col("charge_date")).select(
        "charge_id", F.lit("expired_card").alias("rule")
    )
    return dup.unionByName(unknown_tx).unionByName(unknown_acct).unionByName(expired).distinct()


def validated_insert_charges(db: Tables, day: dt.date) -> DataFrame:
    """Violations of the charges received on `day` against those received before.

    Empty means the batch is accepted; otherwise every row says accepted=false.
    """
    charges = db["account_charges"]
    violations = charge_batch_violations(db, received_on(charges, day), received_before(charges, day))
    return violations.select("charge_id", "rule", F.lit(False).alias("accepted"))


VALIDATED_INSERT_CHARGES_SQL = """
WITH batch AS (SELECT DISTINCT * FROM account_charges WHERE CAST(received_at AS DATE) = $day),
existing AS (SELECT * FROM account_charges WHERE received_at < CAST($day AS TIMESTAMP)),
known AS (SELECT lower(trim(card_number)) AS id FROM card_payment
          UNION SELECT lower(trim(account_number)) FROM other_payment
          UNION SELECT lower(trim(account_email)) FROM other_payment),
v AS (
  SELECT charge_id, 'duplicate_key' AS rule FROM batch
  WHERE charge_id IN (SELECT charge_id FROM existing)
     OR charge_id IN (SELECT charge_id FROM batch GROUP BY charge_id HAVING count(*) > 1)
  UNION SELECT charge_id, 'unknown_transaction' FROM batch
  WHERE tran_id NOT IN (SELECT tran_id FROM member_transactions)
  UNION SELECT charge_id, 'unknown_account' FROM batch
  WHERE lower(trim(account_identification)) NOT IN (SELECT id FROM known WHERE id IS NOT NULL)
  UNION SELECT b.charge_id, 'expired_card' FROM batch b
  JOIN card_payment c ON lower(trim(c.card_number)) = lower(trim(b.account_identification))
  WHERE c.expiration_date <= b.charge_date)
SELECT charge_id, rule, false AS accepted FROM v
"""


# ---------------------------------------------------------------- settlement


def settle_pending_transactions(db: Tables) -> DataFrame:
    """Pending transactions with charges, resolved: Approved if any charge succeeded."""
    pending = db["member_transactions"].where(is_code("result", "pending")).select(
        "tran_id", F.col("result").alias("old_result")
    )
    outcome = db["account_charges"].select("tran_id", "success").groupBy("tran_id").agg(
        F.max(F.col("success").cast("int")).alias("_ok")
    )
    return pending.join(outcome, "tran_id").select(
        "tran_id", "old_result",
        F.when(F.col("_ok") == 1, F.lit("Approved")).otherwise(F.lit("Declined")).alias("new_result"),
    )


SETTLE_PENDING_TRANSACTIONS_SQL = """
SELECT t.tran_id, t.result AS old_result,
       CASE WHEN bool_or(c.success) THEN 'Approved' ELSE 'Declined' END AS new_result
FROM member_transactions t JOIN account_charges c ON c.tran_id = t.tran_id
WHERE lower(trim(t.result)) = 'pending'
GROUP BY t.tran_id, t.result
"""


def settled_transactions(db: Tables, settlement: DataFrame) -> DataFrame:
    """The whole transactions table with settled results replaced."""
    changes = settlement.select("tran_id", F.col("new_result").alias("_new"))
    return db["member_transactions"].join(changes, "tran_id", "left").select(
        "tran_id", "transaction_date", "member_id", F.coalesce("_new", "result").alias("result")
    )


def result_domain_violations(rows: DataFrame) -> DataFrame:
    allowed = [v.lower() for v in TRANSACTION_RESULTS]
    return rows.where(~F.lower(F.rtrim("result")).isin(allowed) | F.col("result").isNull())


# ---------------------------------------------------------------- lapsing

LAPSE_WINDOW_DAYS = 400
TWO_YEAR_WINDOW_DAYS = 760


def lapse_inactive_members(db: Tables, as_of: dt.date) -> DataFrame:
    """Current paid members without a successful charge within their window.

    The window is 400 days, 760 for the two-year plan; it applies both to how
    long ago they joined and to how recent their last successful charge is.
    """
    window = F.when(F.col("subscription_level") == 1, TWO_YEAR_WINDOW_DAYS).otherwise(LAPSE_WINDOW_DAYS)
    members = db["members"].where(
        F.col("is_current") & F.col("subscription_level").isin(1, 2, 3, 4)
    ).select(
        "member_id", member_key("member_id").alias("_mk"), "subscription_level",
        club_date("join_date").alias("_joined"),
    ).where(F.col("_joined") < F.date_sub(F.lit(as_of), window))
    tx = db["member_transactions"].select("tran_id", member_key("member_id").alias("_mk"))
    ok = db["account_charges"].where(F.col("success") & (F.col("charge_date") <= F.lit(as_of))).select(
        "tran_id", "charge_date"
    )
    last = ok.join(tx, "tran_id").groupBy("_mk").agg(F.max("charge_date").alias("last_success"))
    return (
        members.join(last, "_mk", "left")
        .where(
            F.col("last_success").isNull()
            | (F.col("last_success") <= F.date_sub(F.lit(as_of), window))
        )
        .select("member_id", "subscription_level", "last_success", F.lit(False).alias("is_current"))
    )


LAPSE_INACTIVE_MEMBERS_SQL = f"""
WITH m AS (SELECT member_id, upper(trim(member_id)) AS mk, subscription_level,
                  {q.club_date('join_date')} AS joined,
                  CASE WHEN subscription_level = 1 THEN 760 ELSE 400 END AS w
           FROM members WHERE is_current AND subscription_level IN (1, 2, 3, 4)),
last AS (SELECT upper(trim(t.member_id)) AS mk, max(c.charge_date) AS last_success
         FROM account_charges c JOIN member_transactions t ON t.tran_id = c.tran_id
         WHERE c.success AND c.charge_date <= $as_of GROUP BY 1)
SELECT m.member_id, m.subscription_level, l.last_success, false AS is_current
FROM m LEFT JOIN last l ON l.mk = m.mk
WHERE m.joined < $as_of - m.w AND (l.last_success IS NULL OR l.last_success <= $as_of - m.w)
"""


def apply_member_flags(db: Tables, changes: DataFrame) -> DataFrame:
    """Members with is_current set from `changes` (member_id, is_current); other columns kept."""
    upd = changes.select(F.col("member_id").alias("_id"), F.col("is_current").alias("_flag"))
    m = db["members"]
    return m.join(upd, m["member_id"] == upd["_id"], "left").select(
        *[F.coalesce("_flag", "is_current").alias("is_current") if c == "is_current" else F.col(c)
          for c in TABLES["members"].columns]
    )


def changed_columns(before: DataFrame, after: DataFrame, key: str, allowed: set[str]) -> DataFrame:
    """Rows (key, column) where `after` differs from `before` outside `allowed`."""
    cols = [c for c in before.columns if c != key and c not in allowed]
    b = before.select(key, *[F.col(c).alias(f"_b_{c}") for c in cols])
    a = after.select(key, *[F.col(c).alias(f"_a_{c}") for c in cols])
    diffs = F.array(*[F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in cols])
    return (
        b.join(a, key, "full")
        .select(key, F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("column"))
    )


# ---------------------------------------------------------------- paid-member report updates

MEMBER_EDITABLE = set(PAID_MEMBER_COLUMNS) - {"member_id"}
ADDRESS_EDITABLE = {"mail_address", "bill_address", "city", "state", "zip_code"}


def update_paid_members(
    db: Tables, where: Column, values: Mapping[str, Column]
) -> tuple[str, DataFrame, DataFrame]:
    """An update through the current-paid-members report.

    `where` selects report rows (it may use any report column); `values`
    sets either member columns or address columns, never both. Only rows
    visible in the report change. Returns (table, new table rows, changed
    report rows); raises RefusedChange if a changed row would leave the
    report or the update spans both tables.
    """
    cols = set(values)
    if cols <= MEMBER_EDITABLE:
        table, key = "members", "member_id"
    elif cols <= ADDRESS_EDITABLE:
        table, key = "addresses", "address_id"
    else:
        raise RefusedChange("an update may change member columns or address columns, not both")
    visible = current_paid_members(db).where(where)
    keys = visible.select(key).distinct().withColumn("_hit", F.lit(True))
    base = db[table]
    if table == "members":
        # Report rows are per address; members change once however many addresses match.
        base_keyed = base.join(keys, "member_id", "left")
    else:
        base_keyed = base.join(keys, "address_id", "left")
    hit = F.col("_hit").isNotNull()
    updated = base_keyed.select(
        *[F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
          for c in TABLES[table].columns],
        "_hit",
    )
    new_rows = updated.drop("_hit")
    if table == "members":
        leaving = updated.where(hit & ~F.coalesce(paid_member_filter(), F.lit(False)))
        if not leaving.limit(1).isEmpty():
            raise RefusedChange("the update would take members out of the current paid members")
    after = db.with_tables(**{table: new_rows}) if hasattr(db, "with_tables") else {**db, table: new_rows}
    changed = current_paid_members(after).join(keys.drop("_hit"), key, "left_semi")
    return table, new_rows, changed

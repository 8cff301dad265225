"""Who is due for renewal on a date, and which account pays.

Two rules are offered:

- `literal`, the club's historical rule: the join day-of-month must equal the
  run date's exactly (so day 31 skips short months), the quarterly plan is
  due when the run month minus the join month is 3, 6 or 9 as plain month
  numbers (no wrap past December, so it under-bills late joiners), and the
  two-year plan needs the same year parity.
- `calendar`, the corrected rule: due every 1, 3, 12 or 24 calendar months
  after joining, clamping to the last day of a shorter month.

The due test is one filter over one scan of `members` (the four plan branches
are disjoint, so their bag union equals a single OR-ed filter). Payment rows
are first reduced to the due members with a semi join. The due members are
materialised and counted first, and broadcast when they fit the broadcast
threshold, so the payment tables are filtered where they are scanned
instead of being shuffled whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import club_date, member_key, month_index
from clubhouse.operators.sizing import measured_side

Tables = Mapping[str, DataFrame]

MONTHLY, QUARTERLY, YEARLY, TWO_YEAR = 4, 3, 2, 1
PERIOD_MONTHS = {TWO_YEAR: 24, YEARLY: 12, QUARTERLY: 3, MONTHLY: 1}

RENEWAL_COLUMNS = (
    "member_id", "first_name", "middle_name", "last_name", "join_date", "subscription_level",
    "plan_price", "card_number", "account_number", "account_email",
)


def literal_due(level: Column, joined: Column, as_of: dt.date) -> Column:
    """The historical due test for one plan level (joined is a date column)."""
    same_day = F.dayofmonth(joined) == F.lit(as_of.day)
    month_gap = F.lit(as_of.month) - F.month(joined)
    same_month = F.month(joined) == F.lit(as_of.month)
    same_parity = F.pmod(F.year(joined), F.lit(2)) == F.lit(as_of.year % 2)
    return same_day & (
        (level == MONTHLY)
        | ((level == QUARTERLY) & month_gap.isin(3, 6, 9))
        | ((level == YEARLY) & same_month)
        | ((level == TWO_YEAR) & same_month & same_parity)
    )


def calendar_due(level: Column, joined: Column, as_of: dt.date) -> Column:
    """Due every period months after joining, clamped to the month end."""
    n = F.lit(as_of.year * 12 + as_of.month - 1) - month_index(joined)
    period = F.lit(None).cast("int")
    for plan, months in PERIOD_MONTHS.items():
        period = F.when(level == plan, F.lit(months)).otherwise(period)
    return (F.pmod(n, period) == 0) & (F.add_months(joined, n) == F.lit(as_of))


RULES = {"literal": literal_due, "calendar": calendar_due}


def due_members(
    db: Tables, as_of: dt.date, rule: str = "literal", levels=(1, 2, 3, 4)
) -> DataFrame:
    """Current members on the given plans who are due on `as_of`, one row each."""
    test = RULES[rule]
    m = db["members"].select(
        "member_id", "first_name", "middle_name", "last_name",
        club_date("join_date").alias("join_date"), "subscription_level", "is_current",
    )
    return (
        m.where(
            F.col("is_current")
            & F.col("subscription_level").isin(list(levels))
            & (F.col("join_date") <= F.lit(as_of))
            & test(F.col("subscription_level"), F.col("join_date"), as_of)
        )
        .drop("is_current")
        .withColumn("_mk", member_key("member_id"))
    )


def _priced(db: Tables, due: DataFrame) -> DataFrame:
    plans = db["subscription_types"].select(
        F.col("sub_id").alias("subscription_level"), "plan_price"
    )
    return due.join(plans, "subscription_level")


def _accounts_of(table: DataFrame, due: DataFrame, *cols: str) -> DataFrame:
    keyed = table.select(member_key("member_id").alias("_mk"), *cols)
    return keyed.join(due.select("_mk"), "_mk", "left_semi")


def with_accounts(db: Tables, due: DataFrame) -> DataFrame:
    """Due members x their cards x their other accounts (nulls where absent)."""
    priced = measured_side(_priced(db, due))
    cards = _accounts_of(db["card_payment"], priced, "card_number")
    other = _accounts_of(db["other_payment"], priced, "account_number", "account_email")
    return (
        priced.join(cards, "_mk", "left").join(other, "_mk", "left").select(*RENEWAL_COLUMNS)
    )


def renewal_list(db: Tables, as_of: dt.date, rule: str = "literal", levels=(1, 2, 3, 4)):
    """Members due on `as_of`, one row per card x other account."""
    return with_accounts(db, due_members(db, as_of, rule, levels))


def renewals_monthly(db: Tables, as_of: dt.date) -> DataFrame:
    return renewal_list(db, as_of, levels=(MONTHLY,))


def renewals_quarterly(db: Tables, as_of: dt.date) -> DataFrame:
    return renewal_list(db, as_of, levels=(QUARTERLY,))


def renewals_yearly(db: Tables, as_of: dt.date) -> DataFrame:
    return renewal_list(db, as_of, levels=(YEARLY,))


def renewals_two_year(db: Tables, as_of: dt.date) -> DataFrame:
    return renewal_list(db, as_of, levels=(TWO_YEAR,))


def renewal_list_calendar(db: Tables, as_of: dt.date) -> DataFrame:
    return renewal_list(db, as_of, rule="calendar")


# ---------------------------------------------------------------- routing

METHOD_ORDER = {"card": 1, "bank": 2, "online": 3}


def account_type_key(c: str | Column) -> Column:
    """Account type ignoring case and spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, " ", ""))


def is_bank(c: str | Column) -> Column:
    return account_type_key(c) == F.lit("bank")


def is_online(c: str | Column) -> Column:
    return account_type_key(c).isin("paypal", "swipe", "googlewallet")


def usable_accounts(db: Tables, members: DataFrame | None = None) -> DataFrame:
    """Per member (by `_mk`): lowest card, lowest usable bank and online account.

    Columns: _mk, card_number, card_expiration, bank_number, online_email.
    With `members` (a frame carrying `_mk`), only those members' rows are read
    through the aggregation.
    """
    cards = db["card_payment"].select(
        member_key("member_id").alias("_mk"), "card_id", "card_number", "expiration_date"
    )
    other = db["other_payment"].select(
        member_key("member_id").alias("_mk"), "account_id", "account_type",
        "account_number", "account_email",
    )
    if members is not None:
        keys = members.select("_mk")
        cards = cards.join(keys, "_mk", "left_semi")
        other = other.join(keys, "_mk", "left_semi")
    best_card = cards.groupBy("_mk").agg(
        F.min_by(F.struct("card_number", "expiration_date"), "card_id").alias("c")
    ).select("_mk", F.col("c.card_number"), F.col("c.expiration_date").alias("card_expiration"))
    best_other = other.groupBy("_mk").agg(
        F.min_by(
            "account_number",
            F.when(is_bank("account_type") & F.col("account_number").isNotNull(), F.col("account_id")),
        ).alias("bank_number"),
        F.min_by(
            "account_email",
            F.when(is_online("account_type") & F.col("account_email").isNotNull(), F.col("account_id")),
        ).alias("online_email"),
    )
    return best_card.join(best_other, "_mk", "full")


def route(accounts: DataFrame) -> tuple[Column, Column]:
    """(method, account_identification) from the columns of `usable_accounts`."""
    method = (
        F.when(F.col("card_number").isNotNull(), F.lit("card"))
        .when(F.col("bank_number").isNotNull(), F.lit("bank"))
        .when(F.col("online_email").isNotNull(), F.lit("online"))
        .otherwise(F.lit("none"))
    )
    account = F.coalesce("card_number", "bank_number", "online_email")
    return method, account


def routed_members(db: Tables, due: DataFrame, measure: bool = True) -> DataFrame:
    """Due members with plan_price, method, account_identification, card_expiration.

    The due members are measured and broadcast when small, so the payment
    tables are filtered where they are read instead of being shuffled.
    """
    priced = _priced(db, due)
    priced = measured_side(priced) if measure else priced
    accounts = usable_accounts(db, priced)
    method, account = route(accounts)
    picked = accounts.select(
        "_mk", method.alias("method"), account.alias("account_identification"), "card_expiration"
    )
    return priced.join(picked, "_mk", "left").select(
        "_mk", "member_id", "plan_price",
        F.coalesce("method", F.lit("none")).alias("method"),
        "account_identification",
        F.when(F.col("method") == "card", F.col("card_expiration")).alias("card_expiration"),
    )


def payment_routing(db: Tables, as_of: dt.date) -> DataFrame:
    """The one account to charge for each member due on `as_of` (literal rule)."""
    return routed_members(db, due_members(db, as_of)).select(
        "member_id", "plan_price", "method", "account_identification"
    )


# ---------------------------------------------------------------- SQL twins

_DUE_LITERAL = f"""
due AS (
  SELECT m.member_id, m.first_name, m.middle_name, m.last_name, m.jd AS join_date,
         m.subscription_level, {q.mkey('m.member_id')} AS mk
  FROM (SELECT *, {q.club_date('join_date')} AS jd FROM members) m
  WHERE m.is_current AND m.jd <= $as_of AND day(m.jd) = day($as_of)
    AND m.subscription_level IN $levels
    AND (m.subscription_level = 4
      OR (m.subscription_level = 3 AND month($as_of) - month(m.jd) IN (3, 6, 9))
      OR (m.subscription_level = 2 AND month(m.jd) = month($as_of))
      OR (m.subscription_level = 1 AND month(m.jd) = month($as_of)
          AND year(m.jd) % 2 = year($as_of) % 2)))
"""

_DUE_CALENDAR = f"""
due AS (
  SELECT member_id, first_name, middle_name, last_name, jd AS join_date,
         subscription_level, {q.mkey('member_id')} AS mk
  FROM (SELECT *, {q.club_date('join_date')} AS jd,
               (year($as_of) * 12 + month($as_of)) - (year(jd) * 12 + month(jd)) AS n,
               CASE subscription_level WHEN 1 THEN 24 WHEN 2 THEN 12 WHEN 3 THEN 3
                    WHEN 4 THEN 1 END AS period
        FROM members)
  WHERE is_current AND jd <= $as_of AND subscription_level IN (1, 2, 3, 4)
    AND n % period = 0 AND CAST(jd + to_months(CAST(n AS INTEGER)) AS DATE) = $as_of)
"""

_WITH_ACCOUNTS = f"""
SELECT d.member_id, d.first_name, d.middle_name, d.last_name, d.join_date,
       d.subscription_level, s.plan_price, c.card_number, o.account_number, o.account_email
FROM due d JOIN subscription_types s ON s.sub_id = d.subscription_level
LEFT JOIN card_payment c ON {q.mkey('c.member_id')} = d.mk
LEFT JOIN other_payment o ON {q.mkey('o.member_id')} = d.mk
"""

RENEWAL_LIST_SQL = f"WITH {_DUE_LITERAL} {_WITH_ACCOUNTS}"
RENEWAL_LIST_CALENDAR_SQL = f"WITH {_DUE_CALENDAR} {_WITH_ACCOUNTS}"

_ROUTED = f"""
cards AS (SELECT {q.mkey('member_id')} AS mk,
                 arg_min(card_number, card_id) AS card_number,
                 arg_min(expiration_date, card_id) AS card_expiration
          FROM card_payment GROUP BY 1),
banks AS (SELECT {q.mkey('member_id')} AS mk, arg_min(account_number, account_id) AS bank_number
          FROM other_payment
          WHERE lower(replace(account_type, ' ', '')) = 'bank' AND account_number IS NOT NULL
          GROUP BY 1),
online AS (SELECT {q.mkey('member_id')} AS mk, arg_min(account_email, account_id) AS online_email
           FROM other_payment
           WHERE lower(replace(account_type, ' ', '')) IN ('paypal', 'swipe', 'googlewallet')
             AND account_email IS NOT NULL
           GROUP BY 1),
routed AS (
  SELECT d.mk, d.member_id, s.plan_price,
         CASE WHEN c.card_number IS NOT NULL THEN 'card'
              WHEN b.bank_number IS NOT NULL THEN 'bank'
              WHEN o.online_email IS NOT NULL THEN 'online' ELSE 'none' END AS method,
         coalesce(c.card_number, b.bank_number, o.online_email) AS account_identification,
         CASE WHEN c.card_number IS NOT NULL THEN c.card_expiration END AS card_expiration
  FROM due d JOIN subscription_types s ON s.sub_id = d.subscription_level
  LEFT JOIN cards c ON c.mk = d.mk LEFT JOIN banks b ON b.mk = d.mk
  LEFT JOIN online o ON o.mk = d.mk)
"""

PAYMENT_ROUTING_SQL = f"""
WITH {_DUE_LITERAL}, {_ROUTED}
SELECT member_id, plan_price, method, account_identification FROM routed
"""

"""The club's standing reports: income, sign-ups, attendance, contact lists.

Every report is a function from the club's tables (a mapping of name to
DataFrame) and its parameters to a lazy DataFrame. Where the report can be
stated in plain SQL, a `*_SQL` template beside it states the same result for
DuckDB; `$name` placeholders take the report's parameters.

Plan notes, for data far larger than one machine:
- Date ranges filter the bare date column, so the bound reaches the Parquet
  scan as a pushed filter.
- Repeated charge sends are removed after the join on `tran_id`, where rows
  are already clustered by `tran_id`, so no extra shuffle is needed.
- Attendance is counted per event before any join (`count(DISTINCT ...)`
  plans as a two-level aggregate, which spreads a hot event over all
  tasks), then joined to the much smaller event table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import club_date, is_code, member_key, month_start
from clubhouse.operators.sizing import measured_side

Tables = Mapping[str, DataFrame]


def approved_transactions(db: Tables) -> DataFrame:
    return db["member_transactions"].where(is_code("result", "approved"))


def successful_charges(db: Tables) -> DataFrame:
    return db["account_charges"].where(F.col("success"))


def counted_income_rows(db: Tables, tx: DataFrame) -> DataFrame:
    """Successful charges joined to the given transactions, each charge once.

    `tx` must carry `tran_id`; its other columns ride along.
    """
    ch = successful_charges(db).select("tran_id", "charge_id", "charge_total", "charge_date")
    return ch.join(tx, "tran_id").dropDuplicates(["tran_id", "charge_id"])


# ---------------------------------------------------------------- income


def monthly_income(db: Tables, begin: dt.date, end: dt.date) -> DataFrame:
    """Income per month of the transaction date, over [begin, end]."""
    tx = approved_transactions(db).where(
        F.col("transaction_date").between(F.lit(begin), F.lit(end))
    ).select("tran_id", month_start("transaction_date").alias("month"))
    return (
        counted_income_rows(db, tx)
        .groupBy("month")
        .agg(F.sum("charge_total").alias("income"))
    )


MONTHLY_INCOME_SQL = f"""
WITH ch AS (SELECT DISTINCT charge_id, tran_id, charge_total
            FROM account_charges WHERE success)
SELECT {q.month_start('t.transaction_date')} AS month,
       CAST(sum(ch.charge_total) AS DECIMAL(29,4)) AS income
FROM member_transactions t JOIN ch ON ch.tran_id = t.tran_id
WHERE {q.code('t.result')} = 'approved'
  AND t.transaction_date BETWEEN $begin AND $end
GROUP BY 1
"""


# ---------------------------------------------------------------- members


def new_signups(db: Tables, begin: dt.date, end: dt.date) -> DataFrame:
    """Members per month of their (valid) join date within [begin, end]."""
    joined = db["members"].select(club_date("join_date").alias("join_date"))
    return (
        joined.where(F.col("join_date").between(F.lit(begin), F.lit(end)))
        .groupBy(month_start("join_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("sign_ups"))
    )


NEW_SIGNUPS_SQL = f"""
SELECT {q.month_start('d')} AS month, count(*) AS sign_ups
FROM (SELECT {q.club_date('join_date')} AS d FROM members)
WHERE d BETWEEN $begin AND $end
GROUP BY 1
"""


def member_birthdays(db: Tables, as_of: dt.date) -> DataFrame:
    """Members (current or lapsed) born in the month of `as_of`."""
    m = db["members"].select(
        "member_id", "first_name", "middle_name", "last_name",
        club_date("birth_date").alias("birth_date"),
    )
    return m.where(F.month("birth_date") == F.lit(as_of.month))


MEMBER_BIRTHDAYS_SQL = f"""
SELECT member_id, first_name, middle_name, last_name, d AS birth_date
FROM (SELECT *, {q.club_date('birth_date')} AS d FROM members)
WHERE month(d) = month($as_of)
"""


def _current_members(db: Tables) -> DataFrame:
    return db["members"].where(F.col("is_current")).withColumn("_mk", member_key("member_id"))


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("_mk", member_key("member_id")).drop("member_id")


def current_member_contact(db: Tables) -> DataFrame:
    """Every address x e-mail x distinct phone of each current member."""
    m = _current_members(db).select("_mk", "member_id", "first_name", "middle_name", "last_name")
    a = _keyed(db["addresses"]).select("_mk", "mail_address", "city", "state", "zip_code")
    e = _keyed(db["member_email"]).select("_mk", "email")
    p = _keyed(db["member_phone"]).select("_mk", "phone_number").distinct()
    return (
        m.join(a, "_mk").join(e, "_mk").join(p, "_mk")
        .select(
            "member_id", "first_name", "middle_name", "last_name", "mail_address",
            "city", "state", "zip_code", "phone_number", "email",
        )
    )


CURRENT_MEMBER_CONTACT_SQL = f"""
WITH m AS (SELECT *, {q.mkey('member_id')} AS mk FROM members WHERE is_current),
p AS (SELECT DISTINCT {q.mkey('member_id')} AS mk, phone_number FROM member_phone)
SELECT m.member_id, m.first_name, m.middle_name, m.last_name, a.mail_address, a.city,
       a.state, a.zip_code, p.phone_number, e.email
FROM m
JOIN addresses a ON {q.mkey('a.member_id')} = m.mk
JOIN member_email e ON {q.mkey('e.member_id')} = m.mk
JOIN p ON p.mk = m.mk
"""


def member_emails(db: Tables) -> DataFrame:
    """Mailing list: one row per e-mail of a current member."""
    m = _current_members(db).select("_mk", "member_id", "first_name", "middle_name", "last_name")
    e = _keyed(db["member_email"]).select("_mk", "email")
    return m.join(e, "_mk").select("member_id", "first_name", "middle_name", "last_name", "email")


MEMBER_EMAILS_SQL = f"""
SELECT m.member_id, m.first_name, m.middle_name, m.last_name, e.email
FROM members m JOIN member_email e ON {q.mkey('e.member_id')} = {q.mkey('m.member_id')}
WHERE m.is_current
"""


PAID_MEMBER_COLUMNS = (
    "member_id", "first_name", "middle_name", "last_name", "gender", "birth_date",
    "join_date", "subscription_level", "is_current", "notes",
)
ADDRESS_COLUMNS = ("address_id", "mail_address", "bill_address", "city", "state", "zip_code")


def paid_member_filter() -> Column:
    return F.col("is_current") & (F.col("subscription_level") != F.lit(5))


def current_paid_members(db: Tables) -> DataFrame:
    """Current members on a paid plan, one row per address."""
    m = (
        db["members"].where(paid_member_filter())
        .withColumn("birth_date", club_date("birth_date"))
        .withColumn("join_date", club_date("join_date"))
        .withColumn("_mk", member_key("member_id"))
        .select("_mk", *PAID_MEMBER_COLUMNS)
    )
    a = _keyed(db["addresses"]).select("_mk", *ADDRESS_COLUMNS)
    return m.join(a, "_mk").select(*PAID_MEMBER_COLUMNS, *ADDRESS_COLUMNS)


CURRENT_PAID_MEMBERS_SQL = f"""
SELECT m.member_id, m.first_name, m.middle_name, m.last_name, m.gender,
       {q.club_date('m.birth_date')} AS birth_date, {q.club_date('m.join_date')} AS join_date,
       m.subscription_level, m.is_current, m.notes,
       a.address_id, a.mail_address, a.bill_address, a.city, a.state, a.zip_code
FROM members m JOIN addresses a ON {q.mkey('a.member_id')} = {q.mkey('m.member_id')}
WHERE m.is_current AND m.subscription_level <> 5
"""


# ---------------------------------------------------------------- ledger


def member_ledger(db: Tables, members: Iterable[str] | DataFrame) -> DataFrame:
    """Every charge attempt of the chosen members, with its transaction.

    `members` is a list of ids or a DataFrame with a `member_id` column (for
    a selection derived from other data); ids compare trimmed, upper-cased.
    """
    tx = db["member_transactions"].withColumn("_mk", member_key("member_id"))
    if isinstance(members, DataFrame):
        chosen = measured_side(members.select(member_key("member_id").alias("_mk")).distinct())
        tx = tx.join(chosen, "_mk", "left_semi")
    else:
        ids = sorted({i.strip().upper() for i in members if i is not None})
        tx = tx.where(F.col("_mk").isin(ids)) if ids else tx.limit(0)
    ch = db["account_charges"].select(
        "tran_id", "charge_id", "charge_date", "charge_total", "account_identification", "success"
    )
    return (
        tx.drop("_mk").join(ch, "tran_id")
        .dropDuplicates(["tran_id", "charge_id"])
        .select(
            "tran_id", "transaction_date", "member_id", "result", "charge_id", "charge_date",
            "charge_total", "account_identification", "success",
        )
    )


# Ledger of lapsed members: the charges that preceded each lapse.
LAPSED_MEMBER_LEDGER_SQL = f"""
WITH ch AS (SELECT DISTINCT charge_id, tran_id, charge_date, charge_total,
                   account_identification, success FROM account_charges)
SELECT t.tran_id, t.transaction_date, t.member_id, t.result, ch.charge_id, ch.charge_date,
       ch.charge_total, ch.account_identification, ch.success
FROM member_transactions t JOIN ch ON ch.tran_id = t.tran_id
WHERE {q.mkey('t.member_id')} IN (SELECT {q.mkey('member_id')} FROM members WHERE NOT is_current)
"""


# ---------------------------------------------------------------- attendance


def distinct_attendance(db: Tables) -> DataFrame:
    """Attendance pairs (normalised member id, event_id), each once."""
    return db["member_events"].select(
        member_key("member_id").alias("member_key"), "event_id"
    ).distinct()


def event_lookup(db: Tables, *cols: str, where=None) -> DataFrame:
    """Event columns for joining to attendance, measured and broadcast when small.

    Events are far fewer than attendance rows; broadcasting them keeps the
    attendance where it is instead of shuffling it by event, which would put
    a busy event's rows in one task.
    """
    events = db["club_events"]
    if where is not None:
        events = events.where(where)
    return measured_side(events.select("event_id", *cols))


def attendance_counts(db: Tables) -> DataFrame:
    """All-time head count per event id in the attendance table."""
    return db["member_events"].groupBy("event_id").agg(
        F.count_distinct(member_key("member_id")).alias("attendance")
    )


ATTENDANCE_COUNTS_SQL = f"""
SELECT event_id, count(DISTINCT {q.mkey('member_id')}) AS attendance
FROM member_events GROUP BY event_id
"""


def event_attendance(db: Tables, begin: dt.date, end: dt.date) -> DataFrame:
    """Head count of each attended event dated within [begin, end]."""
    events = measured_side(
        db["club_events"].where(F.col("event_date").between(F.lit(begin), F.lit(end)))
        .select("event_id", "event_title")
    )
    seen = db["member_events"].join(events.select("event_id"), "event_id", "left_semi")
    counts = seen.groupBy("event_id").agg(
        F.count_distinct(member_key("member_id")).alias("attendance")
    )
    return events.join(counts, "event_id").select("event_id", "event_title", "attendance")


EVENT_ATTENDANCE_SQL = f"""
SELECT e.event_id, e.event_title, count(DISTINCT {q.mkey('a.member_id')}) AS attendance
FROM club_events e JOIN member_events a ON a.event_id = e.event_id
WHERE e.event_date BETWEEN $begin AND $end
GROUP BY e.event_id, e.event_title
"""


def all_events(db: Tables) -> DataFrame:
    """Attended events grouped by title and date, newest first.

    Names are the greatest of each part separately over the group, so two
    organisers sharing a title and date can mix; this is the report's
    long-standing definition and is kept.
    """
    counts = distinct_attendance(db).groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    staff = db["event_staff"].select(
        F.col("staff_id").alias("organizer_id"),
        "staff_first_name", "staff_middle_name", "staff_last_name",
    )
    ev = db["club_events"].select(
        "event_id", "event_title", "event_date", "organizer_id", "event_description"
    )
    grouped = (
        ev.join(staff, "organizer_id")
        .join(counts, "event_id")
        .groupBy("event_title", "event_date")
        .agg(
            F.max("staff_first_name").alias("organizer_first_name"),
            F.max("staff_middle_name").alias("organizer_middle_name"),
            F.max("staff_last_name").alias("organizer_last_name"),
            F.sum("n").alias("attendance"),
            F.max("event_description").alias("event_description"),
        )
    )
    return grouped.orderBy(F.col("event_date").desc(), F.col("event_title").asc()).select(
        "event_title", "organizer_first_name", "organizer_middle_name", "organizer_last_name",
        "attendance", "event_description",
    )


ALL_EVENTS_SQL = f"""
WITH a AS (SELECT DISTINCT {q.mkey('member_id')} AS mk, event_id FROM member_events)
SELECT e.event_title, max(s.staff_first_name) AS organizer_first_name,
       max(s.staff_middle_name) AS organizer_middle_name,
       max(s.staff_last_name) AS organizer_last_name,
       count(*) AS attendance, max(e.event_description) AS event_description
FROM club_events e JOIN event_staff s ON s.staff_id = e.organizer_id
JOIN a ON a.event_id = e.event_id
GROUP BY e.event_title, e.event_date
ORDER BY e.event_date DESC, e.event_title
"""

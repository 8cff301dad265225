"""Deciding which raw payment accounts, logins and lecture series may be stored.

Each function returns every candidate row with `status` (loaded or quarantined)
and `reason`, the first rule that the row breaks, null when it is loaded.
`clubhouse.plans.intake` writes the results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import ACCOUNT_TYPES, member_key, text_key
from clubhouse.sources.schema import TABLES
from clubhouse.sources.text_tables import LINE, UNREADABLE

Tables = Mapping[str, DataFrame]


def _status() -> Column:
    return F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status")


def _known(keys: DataFrame, key: Column, name: str, flag: str) -> DataFrame:
    return keys.select(key.alias(name)).distinct().withColumn(flag, F.lit(True))


# ---------------------------------------------------------------- payment accounts


def payment_accounts(db: Tables) -> DataFrame:
    """Cards, bank accounts and online accounts as one table, with the rules on their identifiers applied.

    A bank account has a number and no e-mail; an online account the reverse.
    """
    return judged_accounts(db).drop("expiration_date")


def judged_accounts(db: Tables) -> DataFrame:
    """`payment_accounts` with the expiration date of cards."""
    bank = text_key("account_type") == F.lit("bank")
    number, email = F.col("account_number"), F.col("account_email")
    identifier = F.when(bank, number).otherwise(email)
    shape = (
        F.when(~F.coalesce(text_key("account_type").isin([t.lower() for t in ACCOUNT_TYPES]), F.lit(False)), "unknown_type")
        .when(identifier.isNull(), "missing_identifier")
        .when(F.when(bank, email).otherwise(number).isNotNull(), "extra_identifier")
    )
    cards = db["card_payment"].select(
        F.lit("card").alias("source"), F.col("card_id").alias("account_id"), member_key("member_id").alias("member_id"),
        F.lit("card").alias("method"), F.col("card_number").alias("account_identification"),
        F.lit(None).cast("string").alias("_shape"), "expiration_date",
    )
    others = db["other_payment"].select(
        F.lit("other").alias("source"), "account_id", member_key("member_id").alias("member_id"),
        F.when(bank, F.lit("bank")).otherwise(F.lit("online")).alias("method"),
        identifier.alias("account_identification"), shape.alias("_shape"), F.lit(None).cast("date").alias("expiration_date"),
    )
    members = _known(db["members"], member_key("member_id"), "member_id", "_member")
    rows = cards.unionByName(others).join(members, "member_id", "left").withColumn(
        "reason", F.when(F.col("_member").isNull(), F.lit("unknown_member")).otherwise(F.col("_shape"))
    )
    loaded = F.col("reason").isNull()
    return rows.select(
        "source", "account_id", "member_id", F.when(loaded, F.col("method")).alias("method"),
        F.when(loaded, F.col("account_identification")).alias("account_identification"), _status(), "reason",
        "expiration_date",
    )


PAYMENT_ACCOUNTS_SQL = f"""
WITH accounts AS (
  SELECT 'card' AS source, card_id AS account_id, {q.mkey('member_id')} AS member_id, 'card' AS method,
         card_number AS identifier, NULL AS extra, true AS known_type FROM card_payment
  UNION ALL
  SELECT 'other', account_id, {q.mkey('member_id')},
         CASE WHEN lower(rtrim(account_type)) = 'bank' THEN 'bank' ELSE 'online' END,
         CASE WHEN lower(rtrim(account_type)) = 'bank' THEN account_number ELSE account_email END,
         CASE WHEN lower(rtrim(account_type)) = 'bank' THEN account_email ELSE account_number END,
         coalesce(lower(rtrim(account_type)) IN ('bank', 'paypal', 'swipe', 'google wallet'), false)
  FROM other_payment),
judged AS (
  SELECT *, CASE
    WHEN NOT EXISTS (SELECT 1 FROM members m WHERE {q.mkey('m.member_id')} = a.member_id) THEN 'unknown_member'
    WHEN source = 'card' THEN NULL
    WHEN NOT known_type THEN 'unknown_type'
    WHEN identifier IS NULL THEN 'missing_identifier'
    WHEN extra IS NOT NULL THEN 'extra_identifier' END AS reason
  FROM accounts a)
SELECT source, account_id, member_id, CASE WHEN reason IS NULL THEN method END AS method,
       CASE WHEN reason IS NULL THEN identifier END AS account_identification,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status, reason
FROM judged
"""


# ---------------------------------------------------------------- addresses


def address_records(records: DataFrame, members: DataFrame) -> DataFrame:
    """Addresses read from delimited text, each judged; `_line` is the record as received.

    Of an unreadable record only the address_id is kept, if it has one. Trailing
    spaces don't count towards a text's length.
    """
    spec = TABLES["addresses"]
    known = _known(members, member_key("member_id"), "_mk", "_member")
    too_long = F.lit(False)
    for column, most in spec.lengths.items():
        if column != "member_id":
            too_long = too_long | F.coalesce(F.length(F.rtrim(column)) > most, F.lit(False))
    reason = (
        F.when(F.col(UNREADABLE).isNotNull(), "unreadable")
        .when(F.col("_member").isNull(), "unknown_member")
        .when(too_long, "too_long")
    )
    whole = F.col(UNREADABLE).isNull()
    return records.join(known, member_key("member_id") == F.col("_mk"), "left").withColumn("reason", reason).select(
        "address_id", *[F.when(whole, F.col(c)).alias(c) for c in spec.columns if c != "address_id"], _status(), "reason", LINE
    )


# ---------------------------------------------------------------- logins


def member_logins(db: Tables) -> DataFrame:
    """Every login with its password hash; of a member's valid logins only the latest is loaded."""
    members = _known(db["members"], member_key("member_id"), "member_id", "_member")
    emails = _known(db["member_email"], F.lower(F.trim("email")), "_email", "_on_file")
    rows = (
        db["member_login_info"]
        .withColumns({"member_id": member_key("member_id"), "_email": F.lower(F.trim("login"))})
        .join(members, "member_id", "left").join(emails, "_email", "left")
        .withColumn("_age", F.struct("change_date", "pass_id"))
    )
    valid = F.col("_member").isNotNull() & F.col("_on_file").isNotNull()
    latest = rows.where(valid).groupBy("member_id").agg(F.max("_age").alias("_latest"))
    reason = (
        F.when(F.col("_member").isNull(), "unknown_member")
        .when(F.col("_on_file").isNull(), "unknown_email")
        .when(F.col("_age") < F.col("_latest"), "superseded")
    )
    return rows.join(latest, "member_id", "left").withColumn("reason", reason).select(
        "pass_id", "member_id", "login", "change_date", _status(), "reason", "password_hash"
    )


MEMBER_LOGINS_SQL = f"""
WITH judged AS (
  SELECT pass_id, {q.mkey('member_id')} AS member_id, login, change_date, CASE
    WHEN {q.mkey('member_id')} NOT IN (SELECT {q.mkey('member_id')} FROM members) THEN 'unknown_member'
    WHEN lower(trim(login)) NOT IN (SELECT lower(trim(email)) FROM member_email WHERE email IS NOT NULL)
    THEN 'unknown_email' END AS broken
  FROM member_login_info),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id, broken ORDER BY change_date DESC, pass_id DESC) AS place
  FROM judged),
final AS (
  SELECT *, CASE WHEN broken IS NOT NULL THEN broken WHEN place > 1 THEN 'superseded' END AS reason FROM ranked)
SELECT pass_id, member_id, login, change_date,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status, reason
FROM final
"""


# ---------------------------------------------------------------- series


def lecture_series(db: Tables) -> DataFrame:
    """One row for each series named in events, with the values of its latest event."""
    nested = db["club_events"].where(F.col("series.series_id").isNotNull())
    series = nested.groupBy(F.col("series.series_id").alias("series_id")).agg(
        F.max(F.struct("event_id", "series"))["series"].alias("s"),
        (~F.min("series").eqNullSafe(F.max("series"))).alias("_differs"),
    )
    admins = _known(
        db["event_staff"].where(text_key("staff_type") == F.lit("admin")), F.col("staff_id"), "admin_id", "_admin"
    )
    reason = (
        F.when(F.col("_differs"), "conflicting_values")
        .when(F.col("series_title").isNull() | F.col("start_date").isNull() | F.col("admin_id").isNull(), "missing_value")
        .when(F.col("_admin").isNull(), "not_admin")
    )
    return (
        series.select("s.*", "_differs").join(admins, "admin_id", "left").withColumn("reason", reason)
        .select(
            "series_id", "series_title", "start_date", "end_date", "admin_id", "series_description", _status(), "reason"
        )
    )


LECTURE_SERIES_SQL = """
WITH s AS (
  SELECT series.series_id AS series_id, arg_max(series, event_id) AS s, count(DISTINCT series::VARCHAR) AS variants
  FROM club_events WHERE series.series_id IS NOT NULL GROUP BY 1),
judged AS (
  SELECT *, CASE
    WHEN variants > 1 THEN 'conflicting_values'
    WHEN s.series_title IS NULL OR s.start_date IS NULL OR s.admin_id IS NULL THEN 'missing_value'
    WHEN s.admin_id NOT IN (SELECT staff_id FROM event_staff WHERE lower(rtrim(staff_type)) = 'admin')
    THEN 'not_admin' END AS reason
  FROM s)
SELECT series_id, s.series_title AS series_title, s.start_date AS start_date, s.end_date AS end_date,
       s.admin_id AS admin_id, s.series_description AS series_description,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status, reason
FROM judged
"""


def events_with_series_ids(db: Tables, series: DataFrame) -> DataFrame:
    """All events with a series_id in place of the nested series; null unless that series is loaded."""
    loaded = series.where(F.col("status") == "loaded").select("series_id")
    events = db["club_events"].withColumn("series_id", F.col("series.series_id")).drop("series")
    return events.join(loaded.withColumn("_loaded", F.lit(True)), "series_id", "left").withColumn(
        "series_id", F.when(F.col("_loaded"), F.col("series_id"))
    ).drop("_loaded")

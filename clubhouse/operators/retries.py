"""Charging members whose latest billing failed, on another account that they have on file."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.functions import sql as q
from clubhouse.functions.columns import coin, text_key
from clubhouse.operators.analytics import failed_billings
from clubhouse.operators.identity import max_key, number_rows
from clubhouse.operators.intake import judged_accounts
from clubhouse.operators.sizing import measured_side
from clubhouse.sources.club import table_location

Tables = Mapping[str, DataFrame]


def retry_plan(db: Tables, as_of: dt.date, days: int = 30) -> DataFrame:
    """Every failed billing of the window with what a retry on `as_of` does about it.

    `status` is retried, no_account if every valid account was tried already, or
    charged_today. Cards come first, then banks, then online accounts. A billing
    that has no charge yet, or a successful one, is no failed charge and has no row.
    """
    failed = measured_side(
        failed_billings(db, as_of, days).select("tran_id", F.col("_mk").alias("member_id")).distinct()
    )
    attempts = db["account_charges"].join(failed, "tran_id").checkpoint()
    open_bills = (
        attempts.groupBy("tran_id", "member_id")
        .agg(
            F.max_by("charge_total", "charge_id").alias("amount"),
            F.max(F.coalesce(F.col("charge_date") == F.lit(as_of), F.lit(False))).alias("_today"),
            F.max(F.coalesce("success", F.lit(False))).alias("_paid"),
        )
        .where(~F.col("_paid"))
    )
    tried = attempts.select("tran_id", text_key("account_identification").alias("_key")).distinct()
    valid = (F.col("status") == "loaded") & F.coalesce(F.col("expiration_date") > F.lit(as_of), F.lit(True))
    accounts = judged_accounts(db).where(valid).select(
        "member_id", text_key("account_identification").alias("_key"),
        F.struct(
            F.array_position(F.array(*map(F.lit, ("card", "bank", "online"))), F.col("method")).alias("place"),
            "account_id", "account_identification",
        ).alias("_account"),
    )
    chosen = (
        accounts.join(measured_side(open_bills.select("tran_id", "member_id")), "member_id")
        .join(tried, ["tran_id", "_key"], "left_anti")
        .groupBy("tran_id").agg(F.min("_account")["account_identification"].alias("_chosen"))
    )
    status = F.when(F.col("_today"), "charged_today").when(F.col("_chosen").isNull(), "no_account").otherwise("retried")
    rows = open_bills.join(chosen, "tran_id", "left").withColumn("status", status)
    retried = F.col("status") == "retried"
    start = max_key(db["account_charges"], "charge_id", table_location(db, "account_charges"))
    numbered = number_rows(rows, [(~retried).cast("int"), "tran_id"], start=start, name="_id")
    return numbered.select(
        "tran_id", "member_id", "amount", "status",
        F.when(retried, F.col("_chosen")).alias("account_identification"),
        F.when(retried, F.col("_id")).alias("charge_id"),
        F.when(retried, coin("member_id", F.lit(as_of))).alias("success"),
    )


RETRY_FAILED_PAYMENTS_SQL = f"""
WITH tx AS (
  SELECT {q.mkey('member_id')} AS mk, tran_id, transaction_date AS day, {q.code('result')} AS result
  FROM member_transactions WHERE transaction_date > $start AND transaction_date <= $as_of),
last_day AS (SELECT * FROM tx t WHERE day = (SELECT max(day) FROM tx WHERE tx.mk = t.mk)),
failed AS (
  SELECT mk, max(tran_id) FILTER (result IN ('declined', 'invalid card', 'invalid account')) AS tran_id
  FROM last_day WHERE mk IN (SELECT {q.mkey('member_id')} FROM members WHERE is_current)
  GROUP BY mk HAVING count(*) FILTER (result = 'approved') = 0),
bills AS (
  SELECT tran_id, mk, arg_max(charge_total, charge_id) AS amount, bool_or(charge_date = $as_of) AS today
  FROM failed JOIN account_charges USING (tran_id) GROUP BY tran_id, mk HAVING NOT coalesce(bool_or(success), false)),
accounts AS (
  SELECT {q.mkey('member_id')} AS mk, 1 AS place, card_id AS id, card_number AS account FROM card_payment
  WHERE expiration_date > $as_of OR expiration_date IS NULL
  UNION ALL
  SELECT {q.mkey('member_id')}, 2, account_id, account_number FROM other_payment
  WHERE {q.text('account_type')} = 'bank' AND account_number IS NOT NULL AND account_email IS NULL
  UNION ALL
  SELECT {q.mkey('member_id')}, 3, account_id, account_email FROM other_payment
  WHERE {q.text('account_type')} IN ('paypal', 'swipe', 'google wallet')
    AND account_email IS NOT NULL AND account_number IS NULL),
usable AS (
  SELECT b.tran_id, a.* FROM bills b JOIN accounts a ON a.mk = b.mk
  WHERE NOT EXISTS (SELECT 1 FROM account_charges c WHERE c.tran_id = b.tran_id
                    AND {q.text('c.account_identification')} = {q.text('a.account')})),
chosen AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY tran_id ORDER BY place, id, account) = 1),
judged AS (
  SELECT b.*, CASE WHEN today THEN 'charged_today' WHEN account IS NULL THEN 'no_account' ELSE 'retried' END AS status, account
  FROM bills b LEFT JOIN chosen c ON c.tran_id = b.tran_id)
SELECT tran_id, mk AS member_id, amount, status, CASE WHEN status = 'retried' THEN account END AS account_identification,
       CASE WHEN status = 'retried' THEN (SELECT coalesce(max(charge_id), 0) FROM account_charges)
         + row_number() OVER (PARTITION BY status ORDER BY tran_id) END AS charge_id,
       CASE WHEN status = 'retried' THEN md5(mk || strftime($as_of, '%Y-%m-%d'))[1] < '8' END AS success
FROM judged
"""

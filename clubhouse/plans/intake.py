"""Writing payment accounts, addresses, logins and lecture series to the warehouse.

A load publishes its table together with `<table>_quarantine`, which holds the
refused rows and their reasons. Running it again replaces both.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.operators import intake
from clubhouse.operators.updates import RefusedChange
from clubhouse.sources.club import checkpoint_root, read_club, read_table
from clubhouse.sources.schema import MEMBER_LOGIN_INFO, TABLES
from clubhouse.sources.text_tables import LINE, read_text_table
from clubhouse.sources.warehouse import Warehouse


def _split(table: str, judged: DataFrame) -> dict[str, DataFrame]:
    good, bad = F.col("status") == "loaded", F.col("status") == "quarantined"
    return {table: judged.where(good).drop("status", "reason"), f"{table}_quarantine": judged.where(bad).drop("status")}


def publish_payment_accounts(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Load all payment accounts; return every account with its status."""
    checkpoint_root(spark)
    judged = intake.payment_accounts(read_club(spark, source)).checkpoint()
    Warehouse(spark, root).replace(_split("payment_accounts", judged))
    return judged


def change_payment_accounts(spark: SparkSession, root: str, batch: Mapping[str, DataFrame]) -> DataFrame:
    """Insert a batch of accounts, or replace those with the same source and account_id.

    `batch` holds card_payment and other_payment rows and the members table. One
    row that breaks a rule, or a key given twice, refuses the whole batch.
    """
    checkpoint_root(spark)
    judged = intake.payment_accounts(batch).distinct().checkpoint()
    key = ["source", "account_id"]
    repeated = judged.groupBy(*key).count().where(F.col("count") > 1)
    if not judged.where(F.col("status") == "quarantined").isEmpty() or not repeated.isEmpty():
        raise RefusedChange("payment_accounts: the batch breaks a rule and was not applied")
    wh = Warehouse(spark, root)
    rows = judged.drop("status", "reason")
    wh.replace({"payment_accounts": wh.read("payment_accounts").join(rows, key, "left_anti").unionByName(rows)})
    return rows


def publish_address_file(spark: SparkSession, file: str, members: DataFrame, root: str) -> DataFrame:
    """Load the address table from delimited text; return every record with its status.

    Records that cannot be loaded are stored as received, with their reason.
    """
    checkpoint_root(spark)
    records = read_text_table(spark, file, TABLES["addresses"].schema)
    judged = intake.address_records(records, members).checkpoint()
    refused = judged.where(F.col("status") == "quarantined").select("address_id", F.col(LINE).alias("record"), "reason")
    Warehouse(spark, root).replace(
        {"addresses": judged.where(F.col("status") == "loaded"), "addresses_quarantine": refused}
    )
    return judged.drop(LINE)


def publish_member_logins(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Load one valid login a member; return every login with its status, without password hashes."""
    checkpoint_root(spark)
    club = read_club(spark, source).with_tables(member_login_info=read_table(spark, source, MEMBER_LOGIN_INFO))
    judged = intake.member_logins(club).checkpoint()
    Warehouse(spark, root).replace(_split("member_logins", judged))
    return judged.drop("password_hash")


def publish_series(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Load the series table, and all events with a series_id in place of the nested series."""
    checkpoint_root(spark)
    club = read_club(spark, source)
    judged = intake.lecture_series(club).checkpoint()
    Warehouse(spark, root).replace(
        _split("series", judged) | {"events": intake.events_with_series_ids(club, judged)}
    )
    return judged

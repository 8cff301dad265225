"""Reading raw feeds into typed rows, and deciding which rows to keep.

- `scan_typed_tables` checks every raw table against its declared schema (a
  file whose schema differs is refused) and profiles rows and nulls per
  column, from the Parquet footers where they tell those counts.
- `ingest_members` types the member sheet and tags each row loaded or
  quarantined with the first rule it breaks.
- `ingest_charge_feed` collapses repeated gateway sends and checks each
  charge's references.
- `ingest_rows` binds any raw batch to a table's declared columns (by name
  or position) and converts it, reporting rows that do not convert.

These return DataFrames only; `clubhouse.plans.loads` writes them.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubhouse.functions import sql as q
from clubhouse.functions.columns import club_date, member_key
from clubhouse.operators.sizing import join_side, measure
from clubhouse.sources.club import SchemaMismatch, check_files, read_table, schema_differences
from clubhouse.sources.footers import footer_schema, read_footers
from clubhouse.sources.schema import TABLES

Tables = Mapping[str, DataFrame]


def scan_typed_tables(spark: SparkSession, path: str, tables: Iterable[str] = tuple(TABLES)) -> DataFrame:
    """Row and null counts per column of every table, whose files must all have the declared schema.

    Schemas and counts come from the files' footers, which one job reads in tasks.
    Only columns whose nulls the footers do not tell (lists, structs) are scanned.
    Files in a store that only Spark can open are checked one by one, and their
    tables are scanned.
    """
    names = list(tables)
    files = {n: read_table(spark, path, TABLES[n], check=False).inputFiles() for n in names}
    found = read_footers(spark, files).collect()  # a row for each column and distinct schema
    wrong = {
        f"{r['file']}: " + "; ".join(differences)
        for r in found
        if r["schema"] and (differences := schema_differences(footer_schema(r["schema"]), TABLES[r["table_name"]].schema))
    }
    if wrong:
        raise SchemaMismatch("\n".join(sorted(wrong)))
    closed = {r["table_name"] for r in found if r["schema"] is None}
    for name in closed:
        check_files(spark, path, TABLES[name])

    # the same columns in another order are another schema, so a column can have several rows
    rows, nulls = Counter(), Counter()
    scanned = {(n, c) for n in closed for c in TABLES[n].columns}
    for r in found:
        key = (r["table_name"], r["column_name"])
        if r["null_count"] is None:
            scanned.add(key)
        else:
            nulls[key] += r["null_count"]
        rows[key] += r["row_count"] or 0
    parts = []
    for name in names:
        columns = [c for c in TABLES[name].columns if (name, c) in scanned]
        if columns:
            counts = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(columns)]
            pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
            parts.append(
                read_table(spark, path, TABLES[name], check=False).agg(F.count(F.lit(1)).alias("rows"), *counts)
                .selectExpr(f"'{name}' AS name", "rows", f"stack({len(columns)}, {pairs}) AS (column, nulls)")
            )
    if parts:
        for r in reduce(DataFrame.unionByName, parts).collect():
            rows[r["name"], r["column"]], nulls[r["name"], r["column"]] = r["rows"], r["nulls"]
    return spark.createDataFrame(
        [(n, c, rows[n, c], nulls[n, c]) for n in names for c in TABLES[n].columns],
        "table_name string, column_name string, row_count bigint, null_count bigint",
    )


def scan_typed_tables_sql(tables: Iterable[str] = tuple(TABLES)) -> str:
    parts = []
    for name in tables:
        for c in TABLES[name].columns:
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({c}) AS null_count FROM {name}"
            )
    return " UNION ALL ".join(parts)


SCAN_TYPED_TABLES_SQL = scan_typed_tables_sql()


# ---------------------------------------------------------------- members

def ingest_members(db: Tables, as_of: dt.date) -> DataFrame:
    """Typed member rows, each tagged loaded or quarantined with its first failing rule."""
    m = db["members"].select(
        member_key("member_id").alias("member_id"),
        F.trim("first_name").alias("first_name"),
        F.trim("middle_name").alias("middle_name"),
        F.trim("last_name").alias("last_name"),
        F.upper("gender").alias("gender"),
        club_date("birth_date").alias("birth_date"),
        club_date("join_date").alias("join_date"),
        "subscription_level",
        "is_current",
    )
    plans = db["subscription_types"].select(F.col("sub_id").alias("subscription_level"), F.lit(True).alias("_plan"))
    ids = db["members"].groupBy(member_key("member_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    tagged = m.join(plans, "subscription_level", "left").join(ids, "member_id", "left")

    def too_long(c: str) -> Column:
        return F.col(c).isNull() | (F.length(c) > 20)

    reason = (
        F.when(F.col("birth_date").isNull() | F.col("join_date").isNull(), F.lit("unreadable_date"))
        .when((F.col("birth_date") > F.lit(as_of)) | (F.col("join_date") > F.lit(as_of)), F.lit("future_date"))
        .when(too_long("first_name") | too_long("last_name"), F.lit("bad_name"))
        .when(F.length("gender") > 2, F.lit("bad_gender"))
        .when(F.col("_plan").isNull(), F.lit("unknown_plan"))
        .when(F.col("_copies") > 1, F.lit("duplicate_id"))
    )
    return tagged.select(
        "member_id", "first_name", "middle_name", "last_name", "gender", "birth_date", "join_date",
        "subscription_level", "is_current",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


INGEST_MEMBERS_SQL = f"""
WITH m AS (
  SELECT {q.mkey('member_id')} AS member_id, trim(first_name) AS first_name,
         trim(middle_name) AS middle_name, trim(last_name) AS last_name, upper(gender) AS gender,
         {q.club_date('birth_date')} AS birth_date, {q.club_date('join_date')} AS join_date,
         subscription_level, is_current,
         count(*) OVER (PARTITION BY {q.mkey('member_id')}) AS copies,
         subscription_level IN (SELECT sub_id FROM subscription_types) AS known_plan
  FROM members),
r AS (
  SELECT *, CASE
    WHEN birth_date IS NULL OR join_date IS NULL THEN 'unreadable_date'
    WHEN birth_date > $as_of OR join_date > $as_of THEN 'future_date'
    WHEN first_name IS NULL OR last_name IS NULL OR length(first_name) > 20
         OR length(last_name) > 20 THEN 'bad_name'
    WHEN length(gender) > 2 THEN 'bad_gender'
    WHEN NOT coalesce(known_plan, false) THEN 'unknown_plan'
    WHEN copies > 1 THEN 'duplicate_id' END AS reason
  FROM m)
SELECT member_id, first_name, middle_name, last_name, gender, birth_date, join_date,
       subscription_level, is_current,
       CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status, reason
FROM r
"""


def loaded_members(ingested: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows of the typed members table for the loaded part of an ingest."""
    extra = raw.select(
        member_key("member_id").alias("member_id"), "notes", "interests"
    ).dropDuplicates(["member_id"])
    return (
        ingested.where(F.col("status") == "loaded")
        .join(extra, "member_id", "left")
        .select(
            "member_id", "first_name", "middle_name", "last_name", "gender",
            "birth_date", "join_date", "subscription_level", "is_current", "notes", "interests",
        )
    )


# ---------------------------------------------------------------- charges


def ingest_charge_feed(db: Tables, keep: Iterable[str] = ()) -> DataFrame:
    """One row per distinct charge_id: loaded, or quarantined with a reason. `keep` names columns of the charge to add.

    Transactions are looked up by the ids alone that charges name. Only the
    unknown ones are joined to the charges, which are shuffled once, by
    charge_id, and a second time only if the unknown ids are too many to broadcast.
    """
    charges = db["account_charges"]
    columns = [c for c in dict.fromkeys(["tran_id", "account_identification", *keep]) if c != "charge_id"]
    sent = charges.groupBy("charge_id").agg(F.first(F.struct(*columns)).alias("sent"), F.count(F.lit(1)).alias("copies"))
    feed = sent.select("charge_id", "sent.*", "copies")
    # ids lose their copies after the join only: before it, a task would hold all ids of a large piece of a file
    named = charges.select("tran_id").where(F.col("tran_id").isNotNull())
    missing = named.join(db["member_transactions"].select("tran_id"), "tran_id", "left_anti").distinct()
    unknown, small = measure(missing.withColumn("_unknown", F.lit(True)))
    joined = join_side(feed, unknown, small, "tran_id", "charge_id")
    reason = (
        F.when(F.col("tran_id").isNull() | F.col("_unknown").isNotNull(), F.lit("unknown_transaction"))
        .when(F.length(F.trim("account_identification")) == 0, F.lit("missing_account"))
    )
    return joined.select(
        "charge_id", "tran_id",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
        "copies",
        *[c for c in keep if c not in ("charge_id", "tran_id")],
    )


INGEST_CHARGE_FEED_SQL = """
WITH feed AS (SELECT charge_id, any_value(tran_id) AS tran_id,
                     any_value(account_identification) AS acct, count(*) AS copies
              FROM account_charges GROUP BY charge_id),
r AS (SELECT f.*, CASE
        WHEN f.tran_id NOT IN (SELECT tran_id FROM member_transactions) THEN 'unknown_transaction'
        WHEN length(trim(f.acct)) = 0 THEN 'missing_account' END AS reason
      FROM feed f)
SELECT charge_id, tran_id, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'quarantined' END AS status,
       reason, copies
FROM r
"""


# ---------------------------------------------------------------- generic rows


def _convert(value: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return value
    if isinstance(target, T.DateType) and isinstance(source, T.StringType):
        return club_date(value)
    return value.try_cast(target)


def ingest_rows(raw: DataFrame, table: str, by: str = "name") -> tuple[DataFrame, DataFrame]:
    """Bind raw columns to a table's declared columns and convert them to its types.

    `by="name"` binds columns by name; `by="position"` binds them in order,
    and a row one column short is taken to omit the table's identity (first)
    column, which stays null until keys are assigned. Text dates are read
    strictly (MM-dd-yyyy or yyyy-MM-dd), other values with `try_cast`.

    Returns (typed rows, rejects). A reject is a row where a non-null raw
    value did not convert; it carries the failing column names and the raw
    row as JSON. Typed rows hold only the rows that converted completely.
    """
    spec = TABLES[table]
    cols = spec.columns
    if by == "position":
        names = cols if len(raw.columns) == len(cols) else cols[1:]
        if len(raw.columns) != len(names):
            raise ValueError(f"{table}: {len(raw.columns)} raw columns for {len(cols)} declared")
        bound = raw.toDF(*names)
    elif by == "name":
        missing = [c for c in raw.columns if c not in cols]
        if missing:
            raise ValueError(f"{table}: unknown columns {missing}")
        bound = raw
    else:
        raise ValueError("by must be 'name' or 'position'")
    types = {f.name: f.dataType for f in spec.schema.fields}
    present = set(bound.columns)
    converted = [
        (_convert(F.col(c), bound.schema[c].dataType, types[c]) if c in present else F.lit(None).cast(types[c])).alias(c)
        for c in cols
    ]
    failed = F.filter(
        F.array(*[
            F.when(F.col(c).isNotNull() & _convert(F.col(c), bound.schema[c].dataType, types[c]).isNull(), F.lit(c))
            for c in cols if c in present
        ]),
        lambda x: x.isNotNull(),
    )
    tagged = bound.select(*converted, failed.alias("_failed"), F.to_json(F.struct(*bound.columns)).alias("_raw"))
    typed = tagged.where(F.size("_failed") == 0).select(*cols)
    rejects = tagged.where(F.size("_failed") > 0).select(
        F.col("_failed").alias("columns"), F.col("_raw").alias("raw_row")
    )
    return typed, rejects

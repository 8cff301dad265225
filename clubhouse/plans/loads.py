"""Loading raw feeds into a warehouse, typed and validated.

`load_warehouse` rebuilds every club table from a folder of raw tables, in
key order (parents before children), and publishes all of them together as
new versions, so readers never see a half-loaded set. Each table is typed
with its declared schema; member ids are trimmed and upper-cased and coded
values take their declared spelling. Rows that break a rule (required
column, declared bound, coded domain, duplicate key, or a reference to a
parent that was not loaded) are quarantined with the rules they broke,
not dropped silently. Exact repeated rows are loaded once.

Each table is tagged and written in one pass, partitioned by load status,
so the loaded rows and the quarantined rows come from the same evaluation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubhouse.functions.columns import club_date, member_key, text_key
from clubhouse.operators import topics
from clubhouse.operators.intake import lecture_series
from clubhouse.operators.rules import bound_tests, domain_tests, known_identifiers
from clubhouse.operators.sizing import measure
from clubhouse.sources.club import checkpoint_root, read_club
from clubhouse.sources.ingest import ingest_charge_feed, ingest_members, loaded_members
from clubhouse.sources.schema import LOAD_ORDER, TABLES, TableSpec
from clubhouse.sources.warehouse import MONTH, Warehouse, month_of, new_version

MEMBER_ID_COLUMNS = {"member_id"}


def canonical_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Member ids trimmed and upper-cased; coded values in their declared spelling."""
    out = []
    for c in spec.columns:
        if c in MEMBER_ID_COLUMNS:
            out.append(member_key(c).alias(c))
        elif c in spec.domains:
            spelled = F.col(c)
            for v in spec.domains[c]:
                spelled = F.when(text_key(c) == F.lit(v.lower()), F.lit(v)).otherwise(spelled)
            out.append(spelled.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _rule_flags(spec: TableSpec, as_of: dt.date) -> list[Column]:
    """The rules that a row breaks by itself."""
    flags = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    flags += [F.when(cond, F.lit(name)) for name, cond in bound_tests(spec)]
    flags += [F.when(cond, F.lit(name)) for name, cond in domain_tests(spec)]
    for c in spec.dates:
        flags.append(F.when(club_date(c).isNull(), F.concat(F.lit(f"unreadable_date:{c}="), F.col(c).cast("string"))))
        flags.append(F.when(club_date(c) > F.lit(as_of), F.lit(f"future_date:{c}")))
    if spec.name == "other_payment":
        bank = text_key("account_type") == F.lit("bank")
        needed = F.when(bank, F.col("account_number")).otherwise(F.col("account_email"))
        barred = F.when(bank, F.col("account_email")).otherwise(F.col("account_number"))
        flags.append(F.when(needed.isNull(), F.lit("missing_identifier")))
        flags.append(F.when(barred.isNotNull(), F.lit("extra_identifier")))
    return flags


def _references(spec: TableSpec, parents: Mapping[str, DataFrame]) -> list[tuple[str, Column, DataFrame]]:
    """(rule, the row's reference as text, the values it may have in `_ref`) for each parent at hand."""
    text = lambda c: F.col(c).cast("string")
    out = [
        (f"foreign_key:{fk.column}", text(fk.column), parents[fk.parent].select(text(fk.parent_column).alias("_ref")))
        for fk in spec.foreign_keys if fk.parent in parents
    ]
    if spec.name == "account_charges" and {"card_payment", "other_payment"} <= set(parents):
        accounts = known_identifiers(parents).withColumnRenamed("_id", "_ref")
        out.append(("unknown_account", text_key("account_identification"), accounts))
    if spec.name == "club_events" and "event_staff" in parents:
        admins = parents["event_staff"].where(text_key("staff_type") == F.lit("admin")).select(text("staff_id").alias("_ref"))
        named = F.when(F.col("series").isNotNull(), F.coalesce(text("series.admin_id"), F.lit("none")))
        out.append(("series_admin", named, admins))
    return out


def tag_rules(
    spec: TableSpec, df: DataFrame, loaded: Mapping[str, DataFrame], as_of: dt.date | None = None
) -> DataFrame:
    """Rows as stored, with `_rules`, the array of rules each breaks (empty when clean).

    Rows are shuffled once, by key: copies are dropped and rows that share a key
    counted within that partitioning.
    """
    rows = canonical_rows(spec, df)
    keys = [f"_k{i}" for i in range(len(spec.key))]
    rows = rows.withColumns({
        k: text_key(c) if rows.schema[c].dataType == T.StringType() else F.col(c) for k, c in zip(keys, spec.key)
    })
    keyed = rows.repartition(*keys).distinct().withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    flags = _rule_flags(spec, as_of or dt.date.today()) + [F.when(F.col("_copies") > 1, F.lit("primary_key"))]
    references = _references(spec, loaded)
    if references:
        # References are checked on their distinct values; the missing ones (few)
        # are measured and broadcast back, so the child rows are never shuffled
        # to meet their parents.
        gone_parts = []
        for i, (_, reference, allowed) in enumerate(references):
            refs = rows.select(reference.alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
            gone_parts.append(refs.join(allowed, "_ref", "left_anti").select(F.lit(i).alias("_fk"), "_ref"))
        gone, small = measure(reduce(DataFrame.unionByName, gone_parts))
        for i, (rule, reference, _) in enumerate(references):
            side = gone.where(F.col("_fk") == i).select(F.col("_ref").alias(f"_gone{i}"))
            keyed = keyed.join(F.broadcast(side) if small else side, reference == F.col(f"_gone{i}"), "left")
            flags.append(F.when(F.col(f"_gone{i}").isNotNull(), F.lit(rule)))
    tagged = keyed.withColumn("_rules", F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return tagged.select(*[club_date(c).alias(c) if c in spec.dates else F.col(c) for c in spec.columns], "_rules")


def _stage_derived(wh: Warehouse, loaded: Mapping[str, DataFrame]) -> dict[str, str]:
    """Stage the tables that the loaded rows hold as lists and nested values: topics, their users and series."""
    catalog = topics.catalog_with_keys(loaded)
    series = lecture_series(loaded)
    derived = {
        "interests": catalog.select("interest_id", "interest"),
        "member_interests": topics.member_interest_list(loaded, catalog).select("member_id", "interest_id"),
        "event_interests": topics.event_topic_list(loaded, catalog).select("event_id", "interest_id"),
        "series": series.where(F.col("status") == "loaded").drop("status", "reason"),
    }
    return {name: wh.stage(name, rows) for name, rows in derived.items()}


def load_warehouse(spark: SparkSession, source: str, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Rebuild all club tables from `source` into the warehouse at `root`.

    Each table is tagged and written in one job, partitioned by load status:
    the loaded part becomes the table's new version, the rest its
    quarantine (with the rules each row broke). Member dates after `as_of`, by
    default today, are refused. Topics, their members and events, and lecture
    series get tables of their own. All versions are published together at the
    end. Returns one row per club table with rows loaded and quarantined
    (counted from the written files when the result is read).
    """
    raw = read_club(spark, source)
    wh = Warehouse(spark, root)
    loaded: dict[str, DataFrame] = {}
    staged: dict[str, str] = {}
    for name in LOAD_ORDER:
        spec = TABLES[name]
        base = new_version()
        status = F.when(F.size("_rules") == 0, F.lit("loaded")).otherwise(F.lit("quarantined"))
        tagged = tag_rules(spec, raw[name], loaded, as_of).withColumn("_status", status)
        apart = ["_status"]
        if spec.month_of:
            apart.append(MONTH)
            tagged = tagged.withColumn(MONTH, month_of(spec)).hint("rebalance", *apart)
        tagged.write.partitionBy(*apart).parquet(wh.path(name, base))
        staged[name] = f"{base}/_status=loaded"
        if not wh.exists(wh.path(name, staged[name])):  # no row was loaded
            spark.createDataFrame([], spec.stored_schema).write.parquet(wh.path(name, staged[name]))
        loaded[name] = wh.read_version(name, staged[name]).select(*spec.columns)
    wh.publish(staged | _stage_derived(wh, loaded))
    counts = []
    for name, version in staged.items():
        folder = wh.path(name, version.split("/")[0])
        tagged = (
            spark.read.schema("_status string").option("basePath", folder).parquet(f"{folder}/_status=*")
        )
        counts.append(
            tagged.agg(
                F.count(F.when(F.col("_status") == "loaded", 1)).alias("loaded"),
                F.count(F.when(F.col("_status") == "quarantined", 1)).alias("quarantined"),
            ).select(F.lit(name).alias("table_name"), F.lit(version).alias("version"), "loaded", "quarantined")
        )
    return reduce(DataFrame.unionByName, counts)


def publish_member_sheet(spark: SparkSession, source: str, root: str, as_of: dt.date) -> DataFrame:
    """Ingest the member sheet: loaded rows become the members table, the rest quarantine.

    A rerun publishes a new version of both, replacing the previous outputs.
    """
    checkpoint_root(spark)
    raw = read_club(spark, source)
    result = ingest_members(raw, as_of).checkpoint()
    wh = Warehouse(spark, root)
    wh.replace({
        "members": loaded_members(result, raw["members"]),
        "members_quarantine": result.where(F.col("status") == "quarantined"),
    })
    return result


def publish_charge_feed(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Append the feed's loaded charges that the warehouse does not hold yet.

    Repeated sends collapse to one row; a restart after a stop skips the
    charge ids already written, so no charge is written or quarantined twice.
    """
    checkpoint_root(spark)
    raw = read_club(spark, source)
    columns = TABLES["account_charges"].columns
    checked = ingest_charge_feed(raw, columns).checkpoint()
    wh = Warehouse(spark, root)
    charges = checked.where(F.col("charge_id").isNotNull())
    wh.append_missing("account_charges", charges.where(F.col("status") == "loaded").select(*columns), "charge_id")
    bad = charges.where(F.col("status") == "quarantined").select(*columns, "reason")
    wh.append_missing("account_charges_quarantine", bad, "charge_id")
    return checked.select("charge_id", "tran_id", "status", "reason", "copies")


class DuplicateTopics(ValueError):
    """A catalogue holds two topics that are equal ignoring case."""


def publish_interest_catalog(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Build the topic catalogue from the raw tables and publish it as `interests`.

    A catalogue with two topics equal ignoring case is refused.
    """
    checkpoint_root(spark)
    catalog = topics.interest_catalog(read_club(spark, source)).checkpoint()
    clashes = catalog.groupBy(F.lower("interest")).count().where(F.col("count") > 1)
    if not clashes.isEmpty():
        raise DuplicateTopics("two catalogue topics are equal ignoring case")
    Warehouse(spark, root).replace({"interests": catalog})
    return catalog

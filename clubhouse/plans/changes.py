"""Applying validated changes to a warehouse.

Every change is computed and checked first; only a change that passes is
written, as a new table version (rewrites) or an append (new rows). A
refused change raises `RefusedChange` and leaves the warehouse untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.functions.columns import text_key
from clubhouse.operators import rules, updates
from clubhouse.operators.sizing import measured_side
from clubhouse.operators.updates import RefusedChange
from clubhouse.plans.loads import canonical_rows, tag_rules
from clubhouse.sources.club import Club, checkpoint_root
from clubhouse.sources.schema import TABLES
from clubhouse.sources.warehouse import Warehouse


def insert_charges(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Append a batch of charges only if no row breaks a rule; return the violations."""
    wh = Warehouse(spark, root)
    db = wh.club()
    checkpoint_root(spark)
    batch = batch.checkpoint()
    violations = updates.charge_batch_violations(db, batch, db["account_charges"]).checkpoint()
    if not violations.isEmpty():
        raise RefusedChange(f"{violations.count()} charge rows break a rule; batch refused")
    wh.append("account_charges", batch.distinct())
    return violations


def insert_received_charges(spark: SparkSession, root: str, day: dt.date, raw: Club) -> DataFrame:
    """Append the charges that `raw` received on `day` unless one breaks a rule; return the violations.

    A warehouse without charges starts with those received before. Charges of
    the day that it already holds are not appended again.
    """
    wh = Warehouse(spark, root)
    checkpoint_root(spark)
    charges = raw["account_charges"]
    wh.adopt({"account_charges": updates.received_before(charges, day)})
    db = wh.club(raw)
    held = db["account_charges"]
    batch = updates.received_on(charges, day).distinct().checkpoint()
    violations = updates.charge_batch_violations(db, batch, updates.received_before(held, day)).checkpoint()
    if violations.isEmpty():
        present = updates.received_on(held, day).select("charge_id")
        wh.append("account_charges", batch.join(present, "charge_id", "left_anti"))
    return violations.select("charge_id", "rule", F.lit(False).alias("accepted"))


def apply_settlement(wh: Warehouse, settlement: DataFrame, raw: Club | None = None) -> None:
    """Write the new results of `settlement`; only the months that hold one are written anew.

    Results are checked against their domain first.
    """
    table = "member_transactions"
    if not updates.result_domain_violations(settlement.select(F.col("new_result").alias("result"))).isEmpty():
        raise RefusedChange("a settled result is outside the result domain")
    if raw is not None and table not in wh.versions():
        wh.replace({table: updates.settled_transactions(raw, settlement)})
        return
    settlement = measured_side(settlement)
    months = wh.months(table, wh.read(table).join(settlement.select("tran_id"), "tran_id", "left_semi"))
    wh.replace_months(table, updates.settled_transactions({table: wh.read(table, months)}, settlement), months)


def settle_pending(spark: SparkSession, root: str, raw: Club | None = None) -> DataFrame:
    """Settle pending transactions that have charges; return the settlement.

    Tables that the warehouse does not hold yet are read from `raw`.
    """
    wh = Warehouse(spark, root)
    checkpoint_root(spark)
    settlement = updates.settle_pending_transactions(wh.club(raw)).checkpoint()
    apply_settlement(wh, settlement, raw)
    return settlement


def lapse_members(spark: SparkSession, root: str, as_of: dt.date, raw: Club | None = None) -> DataFrame:
    """Mark inactive paid members lapsed; refuse if anything but is_current would change.

    Tables that the warehouse does not hold yet are read from `raw`.
    """
    wh = Warehouse(spark, root)
    db = wh.club(raw)
    checkpoint_root(spark)
    lapsing = updates.lapse_inactive_members(db, as_of).checkpoint()
    rows = updates.apply_member_flags(db, lapsing)
    stray = updates.changed_columns(db["members"], rows, "member_id", {"is_current"})
    if not stray.isEmpty():
        raise RefusedChange("the lapse would change columns other than is_current")
    wh.replace({"members": rows})
    return lapsing


def update_paid_members(
    spark: SparkSession, root: str, where: Column, values: Mapping[str, Column], as_of: dt.date, raw: Club | None = None
) -> DataFrame:
    """Update members or addresses through the current-paid-members report; return the changed report rows.

    The update is refused if a member would leave the report, or if a changed row
    breaks a rule that it did not break before, judged on the day `as_of`. Tables
    that the warehouse does not hold yet are read from `raw`.
    """
    wh = Warehouse(spark, root)
    if raw is not None:
        wh.adopt({t: raw[t] for t in ("members", "addresses")})
    db = wh.club(raw)
    checkpoint_root(spark)
    table, rows, changed = updates.update_paid_members(db, where, values)
    rows, changed = rows.checkpoint(), changed.checkpoint()
    spec = TABLES[table]
    own = lambda frame: frame.join(changed.select(*spec.key), list(spec.key), "left_semi")
    if _breaks_rule(spec, own(rows), db, as_of, before=own(db[table])):
        raise RefusedChange(f"{table}: the update breaks a rule and was not applied")
    wh.replace({table: rows})
    return changed


# ---------------------------------------------------------------- any table


def _breaks_rule(spec, rows: DataFrame, db, as_of: dt.date, before: DataFrame | None = None) -> bool:
    """Whether a batch breaks a row rule, repeats a key, lacks a parent, or breaks a rule across tables.

    `before` holds the same rows before an update. It leaves out what they broke
    already, and repeated keys, which an update cannot cause.
    """
    parents = {t: db[t] for t in db if t != spec.name or before is None}
    broken = tag_rules(spec, rows, parents, as_of).select(*spec.key, F.explode("_rules").alias("_rule"))
    if before is not None:
        known = tag_rules(spec, before, parents, as_of).select(*spec.key, F.explode("_rules").alias("_rule"))
        broken = broken.where(F.col("_rule") != "primary_key").exceptAll(known)
    if not broken.isEmpty():
        return True
    if spec.name != "account_charges":
        return False
    expired = lambda charges: rules.check_expired_cards(db.with_tables(**{spec.name: charges}), as_of, dt.date(1900, 1, 1))
    found = expired(rows)
    return not (found if before is None else found.exceptAll(expired(before))).isEmpty()


def validated_insert(spark: SparkSession, root: str, table: str, rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Append a batch to any table only if every rule holds; one bad row refuses it.

    Checked: required columns, declared bounds and domains, keys repeated in
    the batch or already in the table, references to parents, member dates,
    payment account shapes, charge accounts, expired cards and series
    administrators. Dates and cards are judged on the day `as_of`. A row given
    twice repeats its key. Member ids and coded values are stored in canonical form.
    """
    spec = TABLES[table]
    wh = Warehouse(spark, root)
    db = wh.club()
    checkpoint_root(spark)
    batch = canonical_rows(spec, rows.select(*spec.columns)).checkpoint()

    def keyed(df):
        return df.select(*[
            (text_key(c) if df.schema[c].dataType.simpleString() == "string" else F.col(c)).alias(f"_k{i}")
            for i, c in enumerate(spec.key)
        ])

    keys = [f"_k{i}" for i in range(len(spec.key))]
    taken = keyed(batch).join(keyed(db[table]), keys, "left_semi")
    repeated = keyed(batch).groupBy(*keys).count().where(F.col("count") > 1)
    if not taken.isEmpty() or not repeated.isEmpty() or _breaks_rule(spec, batch, db, as_of):
        raise RefusedChange(f"{table}: the batch breaks a rule and was not inserted")
    wh.append(table, batch)
    return batch


def validated_update(
    spark: SparkSession, root: str, table: str, where: Column, values: Mapping[str, Column], as_of: dt.date
) -> DataFrame:
    """Set columns on the rows matching `where` and re-check them before publishing.

    Key columns cannot be changed (identities and keys that children refer
    to stay fixed). Rules are judged on the day `as_of`; what a row broke before
    the update does not count. A table stored by month is written anew only for
    the months that changed rows leave or join. Returns the changed rows.
    """
    spec = TABLES[table]
    if set(values) & set(spec.key):
        raise RefusedChange(f"{table}: key columns {sorted(set(values) & set(spec.key))} cannot change")
    wh = Warehouse(spark, root)
    db = wh.club()
    checkpoint_root(spark)

    def updated(rows: DataFrame) -> DataFrame:
        hit = rows.withColumn("_hit", F.coalesce(where, F.lit(False)))
        return hit.select(
            *[F.when(F.col("_hit"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in spec.columns]
        )

    before = db[table].where(where).checkpoint()
    changed = updated(before).checkpoint()
    if _breaks_rule(spec, changed, db, as_of, before):
        raise RefusedChange(f"{table}: the update breaks a rule and was not applied")
    if spec.month_of:
        months = wh.months(table, before) | wh.months(table, changed)
        wh.replace_months(table, updated(wh.read(table, months)), months)
    else:
        wh.replace({table: updated(db[table])})
    return changed

"""A versioned store for the club's typed tables.

Layout under a warehouse root:

    <root>/<table>/v-<stamp>-<id>/     Parquet files of one version of a table (a full load
                                       writes _status=loaded and _status=quarantined below it;
                                       the loaded folder is the version)
    <root>/_published/                 append-only markers: (table, version, published_at, month)
    <root>/<table>_quarantine/v-.../   rows a load refused, with the rules they broke
    <root>/_runs/<job>/...             staged frames and progress markers of jobs

Transactions and charges are stored by month, in folders _month=yyyy-MM below a
version. A rewrite of some months is a version that holds only those; its
markers name them, and the files of all other months stay as they are.

A rewrite never touches the version readers use: it writes a new version
folder and then appends one marker row naming it. Several tables published
together get their markers in one write, so readers switch to all of them
at once. Appends (new billing rows) go into the current version of a table.
Nothing is deleted; old versions stay until the owner expires them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubhouse.functions.columns import club_date
from clubhouse.sources.club import Club
from clubhouse.sources.schema import TABLES, TableSpec

MARKERS = "_published"
MONTH = "_month"
#: Versions of single months that a table may have beside its last whole version.
MOST_VERSIONS = 12


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v-{stamp}-{uuid.uuid4().hex[:8]}"


def month_of(spec: TableSpec) -> Column:
    """The month under which a row is stored, as yyyy-MM."""
    return F.coalesce(F.date_format(F.col(spec.month_of), "yyyy-MM"), F.lit("none"))


def typed(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """A table's columns with the types in which the warehouse stores them; a date that cannot be read becomes null."""
    return rows.select(*[club_date(c).alias(c) if c in spec.dates else F.col(c) for c in spec.columns])


class Warehouse:
    """Reads and publishes table versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locating -------------------------------------------------------

    def _current(self) -> dict[str, tuple[str, dict[str, str]]]:
        """For every published table, its last whole version and later versions of single months."""
        schema = "table string, version string, published_at timestamp_ntz, month string"
        try:
            markers = self.spark.read.schema(schema).parquet(f"{self.root}/{MARKERS}")
        except Exception as err:  # no marker has been written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return {}
            raise
        last = markers.groupBy("table", "month").agg(F.max(F.struct("published_at", "version")).alias("last")).collect()
        whole = {r["table"]: r["last"] for r in last if r["month"] is None}
        months: dict[str, dict[str, str]] = {t: {} for t in whole}
        for r in last:  # a row for each table and month
            if r["month"] is not None and r["last"] > whole[r["table"]]:
                months[r["table"]][r["month"]] = r["last"]["version"]
        return {t: (w["version"], months[t]) for t, w in whole.items()}

    def versions(self) -> dict[str, str]:
        """The last whole version of every published table."""
        return {t: version for t, (version, _) in self._current().items()}

    def path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/{version}"

    def _held(self, table: str) -> tuple[str, dict[str, str]]:
        current = self._current()
        if table not in current:
            raise KeyError(f"{table} has never been published under {self.root}")
        return current[table]

    def read_version(self, table: str, version: str) -> DataFrame:
        """One version of a table as it was written; with `_month`, if the table is stored by month."""
        spec = TABLES.get(table)
        if spec is None:
            return self.spark.read.parquet(self.path(table, version))
        fields = list(spec.stored_schema.fields) + ([T.StructField(MONTH, T.StringType())] if spec.month_of else [])
        return self.spark.read.schema(T.StructType(fields)).parquet(self.path(table, version))

    def _frame(self, table: str, version: str, later: Mapping[str, str], months: Iterable[str] | None = None) -> DataFrame:
        rows = self.read_version(table, version)
        if table not in TABLES or not TABLES[table].month_of:
            return rows
        if later:
            rows = rows.where(~F.col(MONTH).isin(list(later)))
        for own in sorted(set(later.values())):
            rows = rows.unionByName(
                self.read_version(table, own).where(F.col(MONTH).isin([m for m, v in later.items() if v == own]))
            )
        if months is not None:
            rows = rows.where(F.col(MONTH).isin(list(months)))
        return rows.select(*TABLES[table].columns)

    def club(self, raw: Club | None = None) -> Club:
        """The current state of every published club table; others come from `raw`, if given."""
        current = {t: state for t, state in self._current().items() if t in TABLES}
        frames = {t: self._frame(t, *state) for t, state in current.items()}
        paths = {t: self.path(t, version) for t, (version, later) in current.items() if not later}
        return raw.with_tables(**frames) if raw is not None else Club(self.spark, None, frames, paths=paths)

    def read(self, table: str, months: Iterable[str] | None = None) -> DataFrame:
        """The current state of any published table, or only some months of one that is stored by month."""
        return self._frame(table, *self._held(table), months)

    def months(self, table: str, rows: DataFrame) -> set[str]:
        """The months in which the warehouse stores these rows of a table."""
        return {r[0] for r in rows.select(month_of(TABLES[table])).distinct().collect()}  # a row a month

    # -- writing --------------------------------------------------------

    def _write(self, table: str, rows: DataFrame, version: str, mode: str = "errorifexists") -> None:
        spec = TABLES.get(table)
        out = typed(spec, rows) if spec else rows
        if spec and spec.month_of:
            # a month's rows meet in few files; adaptive execution splits a busy month
            out = out.withColumn(MONTH, month_of(spec)).hint("rebalance", MONTH)
            out.write.mode(mode).partitionBy(MONTH).parquet(self.path(table, version))
        else:
            out.write.mode(mode).parquet(self.path(table, version))

    def stage(self, table: str, rows: DataFrame) -> str:
        """Write rows as a new, not yet visible, version of a table."""
        version = new_version()
        self._write(table, rows, version)
        return version

    def publish(self, versions: Mapping[str, str], months: Mapping[str, Iterable[str]] | None = None) -> None:
        """Make staged versions current, all in one marker write.

        A table with an entry in `months` keeps all other months as they are.
        """
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, v, now, m) for t, v in versions.items() for m in ([None] if t not in (months or {}) else sorted(months[t]))]
        marker = self.spark.createDataFrame(rows, "table string, version string, published_at timestamp_ntz, month string")
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/{MARKERS}")

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Stage new versions of several tables and publish them together."""
        staged = {t: self.stage(t, rows) for t, rows in tables.items()}
        self.publish(staged)
        return staged

    def replace_months(self, table: str, rows: DataFrame, months: set[str]) -> None:
        """Make `rows` all that a table holds for `months`. Files of other months are neither read nor written.

        Once a table has MOST_VERSIONS versions of single months, they are written anew as one.
        """
        if not months:
            return
        _, later = self._held(table)
        others = set(later) - months
        if others and len({later[m] for m in others}) >= MOST_VERSIONS:
            rows, months = rows.unionByName(self.read(table, others)), months | others
        self.publish({table: self.stage(table, rows)}, {table: months})

    def adopt(self, tables: Mapping[str, DataFrame]) -> None:
        """Publish those of `tables` that the warehouse does not hold yet."""
        held = self.versions()
        missing = {t: rows for t, rows in tables.items() if t not in held}
        if missing:
            self.replace(missing)

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to the current version of a table, or of each month that they belong to."""
        version, later = self._held(table)
        if not later:
            self._write(table, rows, version, "append")
            return
        touched = self.months(table, rows)
        month = month_of(TABLES[table])
        if touched - set(later):
            self._write(table, rows.where(~month.isin(list(later))), version, "append")
        for own in sorted({later[m] for m in touched & set(later)}):
            self._write(table, rows.where(month.isin([m for m, v in later.items() if v == own])), own, "append")

    def append_missing(self, table: str, rows: DataFrame, key: str) -> None:
        """Append the rows whose key the table lacks; a table not yet published starts with them."""
        if table in self.versions():
            self.append(table, rows.join(self.read(table).select(key), key, "left_anti").select(*rows.columns))
        else:
            self.replace({table: rows})

    def run_folder(self, job: str, key: str) -> str:
        return f"{self.root}/_runs/{job}/{key}"

    def finish(self, run: str) -> None:
        """Mark the last staged plan of a run as written."""
        done = self.spark.createDataFrame([(latest_attempt(self, f"{run}/staged"),)], "attempt string")
        done.write.mode("append").parquet(f"{run}/finished")

    def exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).limit(0).collect()
            return True
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return False
            raise


def stage_plan(wh: Warehouse, run: str, plan: DataFrame) -> DataFrame:
    """Write a plan to a fresh folder, and name it once it is complete."""
    attempt = new_version()
    plan.write.parquet(f"{run}/{attempt}")
    wh.spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{run}/staged")
    return wh.spark.read.parquet(f"{run}/{attempt}")


def latest_attempt(wh: Warehouse, markers: str) -> str | None:
    """The last attempt that a folder of markers names."""
    return wh.spark.read.parquet(markers).agg(F.max("attempt")).first()[0] if wh.exists(markers) else None


def staged_plan(wh: Warehouse, run: str) -> DataFrame | None:
    """The last complete plan of a run, if there is one."""
    attempt = latest_attempt(wh, f"{run}/staged")
    return wh.spark.read.parquet(f"{run}/{attempt}") if attempt else None

"""Reading the club's tables.

A `Club` is a read-only mapping of table name to DataFrame over one folder
that holds `<table>.parquet` for each table. Tables are read lazily, only
when a job asks for them, with their declared schema, so Catalyst sees the
exact types and prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clubhouse.sources.schema import TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(dt: T.DataType):
    """Data type without nullability, for comparing stored and declared schemas."""
    if isinstance(dt, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dt.fields))
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    return dt.simpleString()


def schema_differences(stored: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between a file's schema and the declared one."""
    have = {f.name: _shape(f.dataType) for f in stored.fields}
    want = {f.name: _shape(f.dataType) for f in declared.fields}
    out = [f"missing column {c}" for c in want if c not in have]
    out += [f"unexpected column {c}" for c in have if c not in want]
    out += [
        f"column {c}: stored {have[c]}, declared {want[c]}"
        for c in want
        if c in have and have[c] != want[c]
    ]
    return out


# Paths whose stored schema was already checked in this process, per session.
_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, root: str, spec: TableSpec, check: bool = True) -> DataFrame:
    """Read one table with its declared schema; fail if the files disagree.

    Inferring a stored schema costs a small Spark job, so each path is
    checked once per session; inputs and warehouse versions are immutable.
    """
    path = table_path(root, spec.name)
    seen = (spark.sparkContext.applicationId, path)
    if check and seen not in _CHECKED:
        diffs = schema_differences(spark.read.parquet(path).schema, spec.schema)
        if diffs:
            raise SchemaMismatch(f"{path}: " + "; ".join(diffs))
        _CHECKED.add(seen)
    return spark.read.schema(spec.schema).parquet(path)


def check_files(spark: SparkSession, root: str, spec: TableSpec, at_once: int = 16) -> None:
    """Fail if any file of a table has another schema than declared.

    A merged schema would hide a file that lacks a column, so each file's
    footer is read on its own, `at_once` of them at a time.
    """

    def differences(file: str) -> str | None:
        found = schema_differences(spark.read.parquet(file).schema, spec.schema)
        return f"{file}: " + "; ".join(found) if found else None

    files = spark.read.schema(spec.schema).parquet(table_path(root, spec.name)).inputFiles()
    with ThreadPoolExecutor(at_once) as pool:
        wrong = [w for w in pool.map(differences, files) if w]
    if wrong:
        raise SchemaMismatch("\n".join(wrong))


class Club(Mapping[str, DataFrame]):
    """The club's tables under one folder, read on first use.

    `overrides` replaces tables by DataFrames (a staged batch, tables with
    rows appended by an earlier step), without touching the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        overrides: Mapping[str, DataFrame] | None = None,
        check_schema: bool = True,
        paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.check_schema = check_schema
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._paths: dict[str, str] = dict(paths or {})
        self._read_cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLES or self.root is None:
                raise KeyError(name)
            frame = read_table(self.spark, self.root, TABLES[name], self.check_schema)
            self._frames[name] = frame
            self._read_cache[name] = frame
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES if self.root is not None else self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_tables(self, **frames: DataFrame) -> Club:
        """A copy of this club with some tables replaced."""
        merged = {**self._frames, **frames}
        paths = {t: p for t, p in self._paths.items() if t not in frames}
        return Club(self.spark, self.root, merged, self.check_schema, paths)

    def location(self, name: str) -> str | None:
        """The Parquet path a table is read from, when it is read from files as is."""
        if name in self._paths:
            return self._paths[name]
        if self.root is not None and name in TABLES and (
            name not in self._frames or self._frames[name] is self._read_cache.get(name)
        ):
            return table_path(self.root, name)
        return None


def read_club(spark: SparkSession, root: str, check_schema: bool = True) -> Club:
    return Club(spark, root, check_schema=check_schema)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    On a cluster it must be set (spark.checkpoint.dir). A local session
    without it, where driver and executors share one machine, gets a fresh
    temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="clubhouse-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def table_location(db: Mapping[str, DataFrame], name: str) -> str | None:
    """Where a table's files are, if `db` knows and the table is read unchanged."""
    return db.location(name) if isinstance(db, Club) else None

"""Broadcasting a join side only when its measured size allows it.

The planner broadcasts a side when its estimated size is under
`spark.sql.autoBroadcastJoinThreshold`, but estimates of filtered relations
are taken from whole-file sizes, and adaptive execution only switches to a
broadcast after both sides have already been shuffled. Some sides are small
because of what they select (the members due on one day, the handful of
unknown account identifiers), yet grow with the data. Those are
materialised once to the checkpoint folder, counted, and broadcast only if
rows x estimated row width fits the threshold; otherwise the ordinary
shuffle join runs. Where one key may hold a large share of the rows, as the
house account does, `join_side` deals its rows to several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubhouse.sources.club import checkpoint_root

DEFAULT_THRESHOLD = 10 * 1024 * 1024

#: Tasks among which the rows of one key are dealt.
SPREAD = 16


def _threshold(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_THRESHOLD))
    digits = "".join(ch for ch in raw if ch.isdigit() or ch == "-")
    unit = raw.strip().lower()[len(digits):].strip()
    scale = {"": 1, "b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    try:
        return int(digits) * scale.get(unit, 1)
    except ValueError:
        return DEFAULT_THRESHOLD


def _width(dt: T.DataType) -> int:
    if isinstance(dt, T.StructType):
        return sum(_width(f.dataType) for f in dt.fields)
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return 64
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return 32
    if isinstance(dt, T.DecimalType):
        return 16
    if isinstance(dt, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dt, (T.ShortType,)):
        return 2
    if isinstance(dt, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    return 8


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row, from the schema's types (strings taken as 32 bytes)."""
    return max(8, sum(_width(f.dataType) for f in df.schema.fields))


def measure(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialise `df`; report whether its measured size fits the broadcast threshold."""
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    limit = _threshold(fixed)
    if limit <= 0:
        return fixed, False
    return fixed, fixed.count() * row_width(fixed) <= limit


def measured_side(df: DataFrame) -> DataFrame:
    """Materialise `df`; hint a broadcast if its measured size fits the threshold."""
    fixed, small = measure(df)
    return F.broadcast(fixed) if small else fixed


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def join_side(rows: DataFrame, side: DataFrame, small: bool, on: str, by: str, how: str = "left") -> DataFrame:
    """Join `rows` to a measured side (left, inner, semi or anti), however many rows share a key.

    A side that is not small is copied SPREAD times, and column `by` decides which
    copy a row meets, so a busy key's rows are not sorted in one task.
    """
    if small:
        return rows.join(F.broadcast(side), on, how)
    copies = side.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("_copy", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    return dealt.repartition(partitions(rows), on, "_copy").join(copies, [on, "_copy"], how).drop("_copy")


def combine(rows: DataFrame, keys: list[str], total: Column) -> DataFrame:
    """`rows` grouped by `keys`, for many distinct keys; `total` is an aggregate that can be taken of its own results.

    Rows are dealt to all shuffle partitions before they are combined, so a task
    holds its part of the keys and not those of a large piece of a file. The
    rows of a busy key are first combined in up to SPREAD tasks.
    """
    parts = partitions(rows)
    dealt = rows.withColumn("_task", F.spark_partition_id() % SPREAD).repartition(parts, *keys, "_task")
    return dealt.groupBy(*keys, "_task").agg(total).drop("_task").repartition(parts, *keys).groupBy(*keys).agg(total)

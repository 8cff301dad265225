"""Consecutive keys for new rows, at any size.

A store's identity column hands out max+1, max+2, ... one row at a time. A
global `row_number()` window would do the same in Spark but runs in a single
task, and `monotonically_increasing_id` leaves gaps. Here rows are
range-partitioned on the ordering columns, sorted within each partition and
given a local position; the per-partition counts (one small row per
partition) are turned into running offsets and broadcast back. The ranged
frame is checkpointed first so that both passes see the same partitioning,
even if an executor is lost and a partition is recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubhouse.functions.columns import member_key
from clubhouse.sources.club import checkpoint_root, table_location

# Local positions come from monotonically_increasing_id, whose upper bits hold
# the partition index and lower 33 bits the row's position in the partition.
_POSITION_BITS = 33


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    start: int = 0,
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add `name` = start + 1, start + 2, ... in `order_by` order, without gaps.

    Ties in `order_by` are numbered in an arbitrary but fixed order.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or _partitions(df)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_pos",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS),
        )
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.lit(start) + F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_part", "_pos", "_offset")
    )


def footer_session(spark: SparkSession) -> SparkSession:
    """A session of its own that answers MIN/MAX/COUNT over Parquet from file footers.

    It uses the DataSource V2 Parquet reader with aggregate pushdown; queries
    planned in `spark` meanwhile keep the normal reader.
    """
    session = spark.newSession()
    v1 = (spark.conf.get("spark.sql.sources.useV1SourceList", None) or "").split(",")
    session.conf.set("spark.sql.sources.useV1SourceList", ",".join(s for s in v1 if s.strip().lower() != "parquet"))
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def lacks_statistics(error: Exception) -> bool:
    """Whether a footer read failed because a file has no usable statistics."""
    return "to false and execute again" in str(error)


def flat_schema(schema: T.StructType) -> bool:
    """True when no column is a struct, list or map.

    Footer aggregates are only used on such tables: with a nested column
    earlier in the file, the pushed-down count of a later column was seen to
    read another column's statistics.
    """
    return not any(isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) for f in schema.fields)


def max_key(df: DataFrame, column: str, path: str | None = None) -> int:
    """Greatest existing key, 0 for an empty table (one scalar to the driver).

    With the Parquet `path` of a flat table, the maximum comes from the
    files' footer statistics without reading any rows; otherwise (or if a
    file lacks statistics) the column is aggregated.
    """
    row = None
    if path is not None and flat_schema(df.schema):
        spark = df.sparkSession
        try:
            row = footer_session(spark).read.parquet(path).agg(F.max(column).alias("m")).first()
        except Exception as error:
            if not lacks_statistics(error):
                raise
    if row is None:
        row = df.agg(F.max(column).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_identity(db: Mapping[str, DataFrame]) -> DataFrame:
    """Number an opening transaction for each member who has none.

    The batch is every member without any transaction under their id; each
    gets tran_id = current max + rank by member_id.
    """
    tx = db["member_transactions"]
    members = db["members"].select("member_id", member_key("member_id").alias("_mk"))
    seen = tx.select(member_key("member_id").alias("_mk")).distinct()  # a member may own most rows
    batch = members.join(seen, "_mk", "left_anti").drop("_mk")
    start = max_key(tx, "tran_id", table_location(db, "member_transactions"))
    return number_rows(batch, ["member_id"], start=start, name="tran_id").select(
        "member_id", "tran_id"
    )


ASSIGN_IDENTITY_SQL = """
SELECT m.member_id,
       (SELECT coalesce(max(tran_id), 0) FROM member_transactions)
         + row_number() OVER (ORDER BY m.member_id) AS tran_id
FROM members m
WHERE upper(trim(m.member_id)) NOT IN (SELECT upper(trim(member_id)) FROM member_transactions)
"""

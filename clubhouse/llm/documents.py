"""Reading the documents table and moving its texts between Spark and Python in Arrow batches."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubhouse.operators.sizing import measured_side
from clubhouse.sources.club import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def numbered(docs: DataFrame) -> tuple[DataFrame, int]:
    """(doc_id, text, row) for every row of `docs`, and their number. Rows count from 0 without gaps.

    The numbers stay the same when the frame is used again, however Spark then
    cuts its files into parts: they come from each row's file and its place there.
    Rows that are not a whole table read from Parquet files are written first.
    """
    file, at = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")
    try:
        placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", file, at)
        files = measured_side(
            placed.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.max("at").alias("last"), F.sum("at").alias("places"))
        )
        n = F.col("rows")
        whole = files.where((F.col("last") != n - 1) | (F.col("places") != n * (n - 1) / 2)).isEmpty()
    except AnalysisException:  # no rows of files
        whole = False
    if not whole:
        path = scratch_path(docs.sparkSession, "documents")
        docs.select("doc_id", "text").write.parquet(path)
        return numbered(docs.sparkSession.read.schema(docs.select("doc_id", "text").schema).parquet(path))
    starts = files.select("file", (F.sum("rows").over(Window.orderBy("file")) - n).alias("start"))  # one row a file
    total = files.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    return placed.join(measured_side(starts), "file").select("doc_id", "text", (F.col("start") + F.col("at")).alias("row")), total


def as_bytes(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def as_strings(column: pa.Array) -> list[str]:
    """A text column as strings; null counts as empty."""
    return [x or "" for x in column.to_pylist()]


def slices(batch: pa.RecordBatch, column: str, size: int = 4_000_000):
    """A batch cut into parts of about `size` bytes of text, so that what a task holds at once stays small."""
    start, held = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        held += n
        if held >= size:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


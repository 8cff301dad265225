"""Schemas, row counts and null counts of Parquet files, read from their footers in tasks.

However many files a table has, they are one Spark job, and the driver gets one row
for each column and distinct schema. Tasks open the files with pyarrow, which
knows local disks, HDFS and the common object stores.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILES_PER_TASK = 64
FOOTER_COLUMNS = "table_name string, file string, schema string, column_name string, row_count long, null_count long"


def _stored_type(field, physical: str) -> str:
    """A stored column's type as Spark reads it, in JSON; void if Spark has none for it."""
    from pyspark.errors import PySparkTypeError
    from pyspark.sql.pandas.types import from_arrow_type

    if physical == "INT96":  # an instant, although the file names no time zone
        return "timestamp"
    try:
        return from_arrow_type(field.type, prefer_timestamp_ntz=True).jsonValue()
    except PySparkTypeError:
        return "void"


def _footer_rows(table: str, uri: str) -> list[tuple]:
    """One row a column; a single row without a schema if pyarrow cannot open the file."""
    import pyarrow as pa
    import pyarrow.fs as fs
    import pyarrow.parquet as pq

    try:
        store, path = fs.FileSystem.from_uri(uri)
        with store.open_input_file(path) as source:
            footer = pq.read_metadata(source)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return [(table, uri, None, None, None, None)]
    leaves = [footer.schema.column(i) for i in range(footer.num_columns)]
    place = {leaf.path: i for i, leaf in enumerate(leaves)}  # flat columns are leaves of their own name
    groups = [footer.row_group(i) for i in range(footer.num_row_groups)]

    def nulls(name: str) -> int | None:
        if name not in place:
            return None
        stats = [g.column(place[name]).statistics for g in groups]
        return sum(s.null_count for s in stats) if all(s is not None and s.has_null_count for s in stats) else None

    fields = list(footer.schema.to_arrow_schema())
    kinds = [_stored_type(f, leaves[place[f.name]].physical_type if f.name in place else "") for f in fields]
    schema = json.dumps([{"name": f.name, "type": t, "nullable": True, "metadata": {}} for f, t in zip(fields, kinds)])
    return [(table, uri, schema, f.name, footer.num_rows, nulls(f.name)) for f in fields]


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in FOOTER_COLUMNS.split(", ")]
    for batch in batches:
        rows = [row for table, uri in zip(batch["table_name"], batch["file"]) for row in _footer_rows(table, uri)]
        yield pd.DataFrame(rows, columns=names).astype({"row_count": "Int64", "null_count": "Int64"})


def footer_schema(fields: str) -> T.StructType:
    """The `schema` of `read_footers` as a Spark schema."""
    return T.StructType.fromJson({"type": "struct", "fields": json.loads(fields)})


def read_footers(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> DataFrame:
    """Rows and nulls of each table's columns, by stored schema.

    `files` names each table's files. `schema` lists the columns and their
    Spark types in JSON, or is null where pyarrow cannot open the files. `null_count` is null for
    nested columns, whose nulls a footer does not tell from empty values, and where
    a file keeps no counts. `file` is one of the files.
    """
    listed = [(table, file) for table, own in files.items() for file in own]
    tasks = -(-len(listed) // FILES_PER_TASK) or 1
    footers = (
        spark.createDataFrame(listed, "table_name string, file string")
        .repartition(tasks)
        .mapInPandas(_read, FOOTER_COLUMNS)
    )
    counted = F.every(F.col("null_count").isNotNull())
    return footers.groupBy("table_name", "schema", "column_name").agg(
        F.min("file").alias("file"),
        F.sum("row_count").alias("row_count"),
        F.when(counted, F.sum("null_count")).alias("null_count"),
    )

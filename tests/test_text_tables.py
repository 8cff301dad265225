"""Delimited text: values survive a round trip, and no line is lost."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

from pyspark.sql import types as T

from clubhouse.sources.text_tables import read_text_table, write_text_table

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("day", T.DateType()),
])


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def test_every_text_survives(spark):
    # Made-up values of all short mixes of what the format gives a meaning.
    parts = ["\\", "\t", "\n", "\r", "N", "n", "t", '"', " ", ",", "é"]
    texts = [None, "", *["".join(p) for n in (1, 2, 3) for p in itertools.product(parts, repeat=n)], "\\N\\\\N" * 5000]
    rows = [(i, t, dt.date(2024, 2, 29) if i % 2 else None) for i, t in enumerate(texts)]
    path = fresh()
    write_text_table(spark.createDataFrame(rows, SCHEMA), path)
    got = read_text_table(spark, path, SCHEMA)
    assert got.where("_unreadable IS NOT NULL").isEmpty()
    assert sorted(tuple(r)[:3] for r in got.collect()) == rows


def test_unreadable_lines_are_kept_with_what_is_wrong(spark):
    # Made-up lines, most of them broken.
    lines = {
        "1\ta\t2024-01-01": (1, "a", dt.date(2024, 1, 1), None),
        "2\ta": (2, "a", None, "columns"),
        "3\ta\t\\N\tb": (3, "a", None, "columns"),
        "": (None, None, None, "columns"),
        "4\ta\\x\t\\N": (4, None, None, "escape"),
        "5\ta\\\t\\N": (5, None, None, "escape"),
        "six\ta\t\\N": (None, "a", None, "type"),
        "7\ta\t2024-02-30": (7, "a", None, "type"),
    }
    path = fresh()
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    got = {r["_line"]: (r["id"], r["text"], r["day"], r["_unreadable"]) for r in read_text_table(spark, path, SCHEMA).collect()}
    assert got == lines

r"""Tables as delimited text, with every character of every value kept.

One record a line, with tabs between values, as databases unload tables in bulk.
`\N` stands for null; a backslash, tab, line feed or carriage return inside a
value is written as `\\`, `\t`, `\n` or `\r`. A record never spans lines, so Spark
can split large files anywhere. Both directions are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = "\\N"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}  # after the backslash itself
#: What a value may hold: plain characters and whole escapes.
VALUE = r"^([^\\]|\\[\\tnr])*+$"

#: The line as received, and why it could not be read (null if it was).
LINE, UNREADABLE = "_line", "_unreadable"


def _written(value: Column) -> Column:
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, escape in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escape))
    return F.coalesce(text, F.lit(NULL))


def text_record(*columns: str) -> Column:
    """The line that holds these columns' values."""
    return F.concat_ws("\t", *[_written(F.col(c)) for c in columns])


def write_text_table(rows: DataFrame, path: str) -> None:
    """Write flat columns as delimited text to a new folder."""
    rows.select(text_record(*rows.columns).alias("value")).write.text(path, lineSep="\n")


def _plain(text: Column) -> Column:
    """A value without its escapes; doubled backslashes are set aside while the others are resolved."""
    def resolved(piece: Column) -> Column:
        for char, escape in ESCAPES.items():
            piece = F.replace(piece, F.lit(escape), F.lit(char))
        return piece

    whole = F.array_join(F.transform(F.split(text, r"\\\\", -1), resolved), "\\")
    return F.when(F.contains(text, F.lit("\\")), whole).otherwise(text)


def read_text_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text with a declared schema of flat columns; every line gives one row.

    `_unreadable` is null for a record that was read whole. Otherwise it says what
    is wrong: `columns` if the line has more or fewer values than declared, `escape`
    if a value holds a broken escape, `type` if one does not convert. Such a row has
    the values that could be read, and null for others. `_line` is the line as received.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.col("value").alias(LINE), F.split("value", "\t", -1).alias("_v"))
    texts, values, broken, lost = [], [], F.lit(False), F.lit(False)
    for i, field in enumerate(schema.fields):
        raw, text = F.get("_v", F.lit(i)), F.col(f"_t{i}")
        sound = raw.rlike(VALUE)
        texts.append(F.when((raw != NULL) & sound, _plain(raw)).alias(f"_t{i}"))
        broken = broken | F.coalesce((raw != NULL) & ~sound, F.lit(False))
        value = text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)
        values.append(value.alias(field.name))
        lost = lost | (text.isNotNull() & value.isNull())
    wrong = F.when(F.size("_v") != len(schema.fields), "columns").when(broken, "escape")
    return lines.select(LINE, wrong.alias("_wrong"), *texts).select(
        *values, LINE, F.coalesce("_wrong", F.when(lost, "type")).alias(UNREADABLE)
    )

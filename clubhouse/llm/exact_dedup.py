"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are equal when they are identical after lower-casing A-Z. No digest
decides equality: documents are split by successive characters until a group
holds one document or its texts have ended.

1. Each task splits its own batches, so a text copied a million times leaves a
   task once, whatever share of the table its copies make up.
2. What is left is dealt out by leading characters. Prefixes shared by too many
   texts are split further by more characters until every share is small.
3. Each share is split on to the end of its texts.

Null text counts as empty. Of equal texts the largest doc_id stays; of repeated
rows with that doc_id exactly one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.documents import LOWER, UPPER, as_bytes
from clubhouse.sources.club import scratch_path

FIRST_DIGIT, GROWTH = 8, 8


def split_equal(texts: list[bytes]) -> list[list[int]]:
    """Positions of equal texts, by splitting on successive bytes.

    A digit is 8 bytes wide at first and doubles as a group survives, so long
    copies take few steps.
    """
    done, work = [], [(range(len(texts)), 0, FIRST_DIGIT)]
    while work:
        group, at, width = work.pop()
        buckets = defaultdict(list)
        for i in group:
            buckets[texts[i][at : at + width]].append(i)
        for digit, members in buckets.items():
            if len(members) == 1 or len(digit) < width:
                done.append(members)
            else:
                work.append((members, at + width, 2 * width))
    return done


def _prefix(depth: int) -> Column:
    return F.translate(F.substring(F.coalesce("text", F.lit("")), 1, depth), UPPER, LOWER)


def radix_share(texts: DataFrame, parts: int) -> Column:
    """The leading characters of column `text` that decide where a row goes.

    A prefix that too many rows share is split by more characters, level by
    level, until no share is large or its texts have ended. Only the crowded
    prefixes come to the driver, at most 4 * `parts` a level.
    """
    limit = max(1000, texts.count() // (4 * parts))
    depth, crowded, levels = FIRST_DIGIT, None, []
    while True:
        prefix = _prefix(depth)
        rows = texts if crowded is None else texts.where(_prefix(depth // GROWTH).isin(crowded))
        counts = rows.groupBy(prefix.alias("p")).count()
        crowded = [r.p for r in counts.where((F.col("count") > limit) & (F.length("p") == depth)).collect()]
        levels.append((prefix, crowded))
        if not crowded:
            break
        depth *= GROWTH
    share = levels[-1][0]
    for prefix, heavy in reversed(levels[:-1]):
        share = F.when(prefix.isin(heavy), share).otherwise(prefix)
    return share


def _by_id(doc_id: int | None) -> tuple[bool, int]:
    """Orders ids, a missing one first."""
    return doc_id is not None, doc_id or 0


def _local_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a batch, with the ids of its documents, largest first."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        texts = [x.lower() for x in as_bytes(batch.column("text"))]
        groups = split_equal(texts)
        members = [sorted((ids[i] for i in g), key=_by_id, reverse=True) for g in groups]
        firsts = [texts[g[0]] for g in groups]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(range(row, row + len(groups)), pa.int64()),
                pa.array([m[0] for m in members], pa.int64()),
                pa.array(members, pa.list_(pa.int64())),
                pa.array([hashlib.sha256(t).hexdigest() for t in firsts], pa.string()),
                pa.array(firsts, pa.binary()).cast(pa.string()),
            ],
            names=["rep", "top", "members", "text_sha256", "text"],
        )
        row += len(groups)


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of a sorted partition, one table for each run of equal keys or of several short runs."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key)
        last = keys[-1] if len(keys) else None
        cut = len(keys)
        while cut and keys[cut - 1] == last:
            cut -= 1
        if cut or (held and held[-1].column(key)[-1] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _runs(batches, "share"):
        texts = as_bytes(rows.column("text"))
        reps, tops, sizes = (rows.column(c).to_pylist() for c in ("rep", "top", "n"))
        out = []
        for group in split_equal(texts):
            keep = max(group, key=lambda i: (_by_id(tops[i]), -reps[i]))
            total = sum(sizes[i] for i in group)
            out += [(reps[i], tops[keep], reps[keep], total) for i in group]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["rep", "keep_id", "keep_rep", "group_size"]
        )


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text): keep_id, group_size, kept and text_sha256."""
    spark = docs.sparkSession
    staged = scratch_path(spark, "exact-copies")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _local_groups, "rep long, top long, members array<long>, text_sha256 string, text string"
    ).write.parquet(staged)
    groups = spark.read.parquet(staged)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        groups.select("rep", "top", F.size("members").cast("long").alias("n"), "text")
        .withColumn("share", radix_share(groups.select("text"), parts))
        .repartition(parts, "share")
        .sortWithinPartitions("share")
    )
    merged = dealt.mapInArrow(_merge_groups, "rep long, keep_id long, keep_rep long, group_size long")
    return (
        groups.select("rep", "members", "text_sha256")
        .join(merged, "rep")
        .select("rep", "keep_id", "keep_rep", "group_size", "text_sha256", F.posexplode("members").alias("at", "doc_id"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            ((F.col("rep") == F.col("keep_rep")) & (F.col("at") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def _best_rows(rows: pa.RecordBatch | pa.Table) -> list[int]:
    """Where the row with the largest id of each distinct text is."""
    ids = rows.column("id").to_pylist()
    return sorted(max(g, key=lambda i: _by_id(ids[i])) for g in split_equal([t.lower() for t in as_bytes(rows.column("text"))]))


def _keep_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(pa.array(_best_rows(batch), pa.int64()))


def _keep_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _runs(batches, "share"):
        yield from rows.take(pa.array(_best_rows(rows), pa.int64())).to_batches()


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one row for each distinct text, the one with the largest doc_id, and the same columns."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        F.col("doc_id").cast("long").alias("id"),
        "text",
    )
    dealt = (
        rows.mapInArrow(_keep_local, rows.schema)
        .withColumn("share", radix_share(rows.select("text"), parts))
        .repartition(parts, "share")
        .sortWithinPartitions("share")
    )
    return dealt.mapInArrow(_keep_one, dealt.schema).select("doc.*")

"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target size in words. A document of a source should appear
target / source size times, a number between 0 and 2. Its whole part is taken
as it is. The fractions are rounded together: two documents of a source meet,
and words move from one to the other, at random but without changing the
expected copies of either, until one has a whole number of copies. So the words
taken from a source miss its target by less than its last document.

Documents first meet within bounded random groups. What is left of each group,
one document, goes up a tree of groups, level by level, until a source has one
left. A source that holds most rows is spread over as many groups as it needs.
All draws are hashes of the documents' ids, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.llm.documents import SPACES
from clubhouse.sources.club import checkpoint_root

#: The weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
GROUP = 4096


def word_count(text: Column | str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row a source.

    `share` times all sizes is divided by weight. No target exceeds `most`
    times its source's size; the excess goes to the others by weight. A source
    reaches its limit earlier the smaller its size for its weight, so in that
    order the first source that does not reach it settles the rate for the rest.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    spent = F.coalesce(F.sum("limit").over(so_far), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0.0))
    rows = rows.withColumn("rate", (total - spent) / left)
    below = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))
    rows = rows.withColumn("settled", F.max(below).over(everything))
    target = F.least("limit", F.coalesce(F.col("settled") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def _uniform(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on two arrays of 64-bit keys only."""
    x = a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def round_group(key: np.ndarray, size: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Fractions `part` of documents of `size` words, rounded in pairs until at most one is left.

    Returns the new fractions; size * part keeps its sum.
    """
    part = part.copy()
    part[size == 0] = 0
    live = np.flatnonzero((part > 0) & (part < 1))
    while len(live) > 1:
        i, j = live[: len(live) // 2 * 2].reshape(-1, 2).T
        a, b = size[i] * part[i], size[j] * part[j]
        up = np.minimum(size[i] - a, b)  # words that can move from j to i, and back
        down = np.minimum(a, size[j] - b)
        first = _uniform(key[i], key[j]) * (up + down) < down
        moved = np.where(first, up, -down)
        whole_i = np.where(first, size[i] - a <= b, a <= size[j] - b)
        whole_j = np.where(first, b <= size[i] - a, size[j] - b <= a)
        part[i], part[j] = np.clip((a + moved) / size[i], 0, 1), np.clip((b - moved) / size[j], 0, 1)
        part[i[whole_i]], part[j[whole_j]] = np.round(part[i[whole_i]]), np.round(part[j[whole_j]])
        live = live[(part[live] > 0) & (part[live] < 1)]
    return part


def _round_groups(last: bool):
    """Rounds one group of a source; in the last round the document that is left is drawn alone."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key", "ascending"), ("size", "ascending")])
        key, size, part = (group.column(c).to_numpy() for c in ("key", "size", "part"))
        part = round_group(key, size.astype(float), part)
        if last:
            part = np.where((part > 0) & (part < 1), _uniform(key, key) < part, part).astype(float)
        return group.set_column(group.column_names.index("part"), "part", pa.array(part))

    return run


def mix_sizes(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of `docs` (doc_id, source, text).

    size counts words, taken the words that the mix takes, repeats counted.
    Null text has no words; documents without a source form one, last in order.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col("doc_id").cast("long"), "source", word_count().alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(sources.select("source", "source_size"), share, most, weights).withColumnRenamed("source", "s")
    groups = F.ceil(F.col("rows") / GROUP).cast("long")
    plan = sources.select("source", groups.alias("groups")).join(
        targets, F.col("source").eqNullSafe(F.col("s"))
    ).select("s", "groups", "source_size", "target").checkpoint()
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumn("key", F.xxhash64("doc_id"))
        .withColumn("whole", F.floor(copies))
        .withColumn("part", copies - F.col("whole"))
        .withColumn("group", F.pmod("key", "groups"))
    )
    most_groups = plan.agg(F.max("groups")).first()[0] or 1
    settled = []
    while True:
        last = most_groups == 1
        rows = rows.groupBy("source", "group").applyInArrow(_round_groups(last), rows.schema).checkpoint()
        open_part = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(rows.where(~open_part))
        if last:
            break
        most_groups = -(-most_groups // GROUP)
        rows = (
            rows.where(open_part)
            .withColumn("groups", F.ceil(F.col("groups") / GROUP).cast("long"))
            .withColumn("group", F.pmod("group", "groups"))
        )
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    taken = (F.col("size") * (F.col("whole") + F.col("part"))).cast("long")
    return out.select("doc_id", "size", "source_size", "target", taken.alias("taken"), (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def mix_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """`docs` with every row as often as the mix takes it, and the same columns. Rows that share a doc_id are taken alike."""
    copies = (
        mix_sizes(docs, share, most, weights).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.min("copies").alias("n"))
        .where(F.col("n") > 0)
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col("doc_id").alias("id"))
    return (
        rows.join(copies, F.col("id").eqNullSafe(F.col("mixed_id")))
        .select("doc", F.explode(F.array_repeat(F.lit(1), F.col("n"))))
        .select("doc.*")
    )

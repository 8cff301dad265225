"""Removing passages that occur more than once, by deep-shallow sorting of text around shared anchors.

A byte goes if a string of `length` bytes that covers it also starts anywhere
else, in the same document or another. All strings are judged on the input.

1. Anchors: of all grams in a string of `length` bytes, the one with the least
   hash. Equal strings have the same anchor at the same place, so only texts
   around anchors whose gram occurs again can hold a repeat.
2. Distinct surroundings of each such anchor meet in one task, however often
   they occur. Their right sides, and their left sides read backwards, are
   sorted: multikey quicksort to a shallow depth, then blind tries for groups
   that still agree. Where all surroundings of a gram have the same 128-bit
   digest, they are equal and there is nothing to sort.
3. The common prefixes of neighbours in both orders tell, for every offset, which
   surroundings share the whole string there.
4. Each document receives the spans found at its anchors and loses their union.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.documents import as_bytes, numbered, slices
from clubhouse.sources.club import scratch_path

GRAM = 128
DIGIT = 8
SHALLOW = 32
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
_POWERS: list[np.ndarray] = []


# ------------------------------------------------------------------ sorting


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "little") ^ int.from_bytes(b[:n], "little")
    return ((differing & -differing).bit_length() - 1) // 8 if differing else n


def _blind_trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """The group in order. Nodes keep only a depth and the byte of each branch; -1 stands for the end of a string."""
    branch = lambda s, depth: s[depth] if depth < len(s) else -1
    root: list = [group[0]]  # a leaf is a list of equal strings, a node is (depth, branches)
    for i in group[1:]:
        s, node = strings[i], root
        while isinstance(node, tuple):
            node = node[1].get(branch(s, node[0])) or next(iter(node[1].values()))
        shared = common_prefix(s, strings[node[0]])
        if shared == len(s) == len(strings[node[0]]):
            node.append(i)
            continue
        other = branch(strings[node[0]], shared)
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            parent, node = node, node[1][branch(s, node[0])]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][branch(s, shared)] = [i]
            continue
        split = (shared, {other: node, branch(s, shared): [i]})
        if parent is None:
            root = split
        else:
            parent[1][branch(s, parent[0])] = split
    out, work = [], [root]
    while work:
        node = work.pop()
        if isinstance(node, tuple):
            work += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            out += node
    return out


def deep_shallow_sort(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings, and the common prefix of each with the one before it in that order."""
    order: list[int] = []
    work = [(list(range(len(strings))), 0)]
    while work:
        group, depth = work.pop()
        if len(group) < 2:
            order += group
        elif depth >= SHALLOW:
            order += _blind_trie_order(strings, group)
        else:
            pivot = strings[group[len(group) // 2]][depth : depth + DIGIT]
            less, same, more = [], [], []
            for i in group:
                digit = strings[i][depth : depth + DIGIT]
                (same if digit == pivot else less if digit < pivot else more).append(i)
            if len(pivot) < DIGIT:  # ended, so equal
                work += [(more, depth), (same, SHALLOW), (less, depth)]
            else:
                work += [(more, depth), (same, depth + DIGIT), (less, depth)]
    shared = [0] + [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])]
    return np.array(order, np.int64), np.array(shared[: len(order)], np.int64)


def repeated_offsets(
    lefts: list[bytes], rights: list[bytes], counts: np.ndarray, length: int, gram: int = GRAM
) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor's surroundings, the largest and smallest offset at which the string of `length` bytes repeats.

    The string at offset d starts d bytes before the anchor. -1: none repeats.
    """
    n = len(lefts)
    far, near = np.full(n, -1), np.full(n, -1)
    classes = []
    for strings in ([s[::-1] for s in lefts], rights):
        order, shared = deep_shallow_sort(strings)
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        classes.append((rank, shared))
    (left_rank, left_shared), (right_rank, right_shared) = classes
    before, after = np.array([len(s) for s in lefts]), np.array([len(s) for s in rights])
    for d in range(length - gram + 1):
        own = np.flatnonzero((before >= d) & (after >= length - d))
        if not len(own):
            continue
        left = np.cumsum(left_shared < d)[left_rank[own]]
        right = np.cumsum(right_shared < length - d)[right_rank[own]]
        _, which = np.unique(left * (n + 1) + right, return_inverse=True)
        found = own[np.bincount(which, counts[own])[which] >= 2]
        far[found] = d
        near[found[near[found] < 0]] = d
    return far, near


# ------------------------------------------------------------------ anchors


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS.clear()
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            p = np.full(n, base, np.uint64)
            p[0] = 1
            _POWERS.append(np.multiply.accumulate(p))
    return _POWERS


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_LETTERS = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _sliding(x: np.ndarray, width: int, best, fill: int) -> np.ndarray:
    """best (minimum or maximum) of x[i : i + width] for every i, positions beyond the end filled."""
    rows = -(-(len(x) + width) // width)
    padded = np.full(rows * width, fill, x.dtype)
    padded[: len(x)] = x
    grid = padded.reshape(rows, width)
    ahead = best.accumulate(grid, axis=1).ravel()
    back = best.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: len(x)], ahead[width - 1 : width - 1 + len(x)])


def anchors(texts: list[bytes], length: int, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """(text, place, gram hash, digest of the surroundings and the anchor's place in them) of every anchor."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    n = len(data)
    if n < length:
        return *(np.empty(0, np.int64) for _ in range(3)), []
    up, down = _powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:n], out=sums[1:])
    room = np.repeat(ends, sizes) - np.arange(n)  # bytes from here to the end of the text
    grams = np.full(n, MASK, np.uint64)
    grams[: n - gram + 1] = _mixed((sums[gram:] - sums[:-gram]) * down[: n - gram + 1])
    grams[room < gram] = MASK
    width = length - gram + 1
    least = _sliding(grams, width, np.minimum, MASK)
    least[room < length] = 0
    reach = _sliding(least[::-1], width, np.maximum, 0)[::-1]  # over the strings that hold the gram
    at = np.flatnonzero((reach == grams) & (room >= gram))
    which = np.searchsorted(ends, at, side="right")
    first = (ends - sizes)[which]
    begin = np.maximum(at - (length - gram), first)
    end = np.minimum(at + length, ends[which])
    joined = b"".join(texts)
    around = [
        hashlib.blake2b(joined[b:e], digest_size=16, salt=(a - b).to_bytes(4, "little")).digest()
        for a, b, e in zip(at.tolist(), begin.tolist(), end.tolist())
    ]
    return which, at - first, grams[at].view(np.int64), around


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left without the spans, and the number of runs removed."""
    kept, at, runs = [], 0, 0
    reached = -1
    for begin, end in sorted((max(0, a), min(len(text), b)) for a, b in spans):
        if begin > reached:
            kept.append(text[at:begin])
            runs += 1
        at = reached = max(reached, end)
    kept.append(text[max(at, 0) :])
    return b"".join(kept), runs


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of `docs` (doc_id, text); kept is binary.

    Null text counts as empty. A repeated row repeats all its passages, so both
    lose everything of `length` bytes or more. Texts shorter than that stay.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = numbered(docs)[0].withColumn("text", F.coalesce("text", F.lit("")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                which, *rest = anchors(as_bytes(part.column("text")), length)
                own = part.column("row").take(pa.array(which))
                place, gram, around = rest
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(place), pa.array(gram), pa.array(around, pa.binary())], names=["row", "place", "gram", "around"]
                )

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, wanted in zip(as_bytes(batch.column("text")), batch.column("wanted").to_pylist()):
                for w in wanted:
                    p = w["place"]
                    out.append((w["gram"], w["around"], w["n"], t[max(0, p - length + GRAM) : p], t[p : p + length]))
            columns = zip(*out) if out else [[]] * 5
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["gram", "around", "n", "left", "right"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        held = pa.Table.from_batches(batches)
        far, near = repeated_offsets(
            held.column("left").to_pylist(), held.column("right").to_pylist(), held.column("n").to_numpy(), length
        )
        held = held.select(["gram", "around"]).append_column("far", pa.array(far)).append_column("near", pa.array(near))
        yield from held.filter(pa.array(far >= 0)).to_batches()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = as_bytes(batch.column("text")), batch.column("spans").to_pylist()
            cut = [_cut(t, [(s["begin"], s["end"]) for s in found or []]) for t, found in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([len(t) - len(kept) for t, (kept, _) in zip(texts, cut)], pa.int64()),
                    pa.array([runs for _, runs in cut], pa.int64()),
                    pa.array([kept for kept, _ in cut], pa.binary()),
                ],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    def staged(frame: DataFrame) -> DataFrame:
        path = scratch_path(spark, "repeated-passages")
        frame.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    found = staged(rows.mapInArrow(find, "row long, place long, gram long, around binary"))
    # written first, so that the joins read plain shuffles and a very frequent gram can be split between tasks
    again = staged(found.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1).select("gram"))
    found = staged(found.join(again, "gram"))
    distinct = staged(
        found.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place")).alias("first"))
    )
    differing = staged(
        distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > 1).select("gram")
    )
    wanted = (
        distinct.join(differing, "gram")
        .groupBy(F.col("first.row").alias("row"))
        .agg(F.collect_list(F.struct(F.col("first.place").alias("place"), "gram", "around", "n")).alias("wanted"))
    )
    compared = (
        rows.select("row", "text").join(wanted, "row")
        .select("text", "wanted")
        .mapInArrow(surroundings, "gram long, around binary, n long, left binary, right binary")
        .repartition(parts, "gram")
        .mapInArrow(compare, "gram long, around binary, far long, near long")
    )
    alike = distinct.join(differing, "gram", "left_anti").select(
        "gram", "around", F.lit(length - GRAM).cast("long").alias("far"), F.lit(0).cast("long").alias("near")
    )
    spans = (
        found.join(compared.unionByName(alike), ["gram", "around"])
        .groupBy("row")
        .agg(
            F.collect_set(
                F.struct(
                    (F.col("place") - F.col("far")).alias("begin"), (F.col("place") - F.col("near") + length).alias("end")
                )
            ).alias("spans")
        )
    )
    return rows.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )

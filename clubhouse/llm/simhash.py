"""Near duplicates by SimHash, with meet-in-the-middle ball hashing to find close fingerprints.

A text is lower-cased (A-Z), cut into words at ASCII white space, and its word
shingles, repeats included, vote with the bits of their XXH64: a fingerprint
bit is 1 if more than half of them have it set. Fewer words than a shingle make
one shingle; a text without words has fingerprint zero and links like any other.

Fingerprints link when at most `max_distance` bits differ. Every distinct
fingerprint emits all variants within half that distance; two that are close
enough meet at a variant in the middle. For an odd distance the bit left over
is taken by leaving out one of four 16-bit blocks in turn, which is far cheaper
than balls of the next radius. Only fingerprints are shuffled, copies once.

In a bucket of equal variants, fingerprints are tied to one another by a star
and by single-bit steps between blocks, never as all pairs, so dense groups
cost as much as their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.documents import as_bytes
from clubhouse.operators.components import connected_components
from clubhouse.sources.club import checkpoint_root

SEED = 42
BLOCK = 16
ALL = (1 << 64) - 1
AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, total, AT_ONCE):
        part = words[start : min(start + AT_ONCE, total) + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in joined], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ball(max_distance: int) -> list[tuple[int, int, int]]:
    """(block left out, bits to keep, bits to flip) of each variant that a fingerprint emits."""
    out = []
    for block in range(64 // BLOCK if max_distance % 2 else 1):
        keep = ~_inside(block, max_distance) & ALL
        free = [1 << i for i in range(64) if keep >> i & 1]
        out += [(block, keep, sum(c)) for n in range(max_distance // 2 + 1) for c in combinations(free, n)]
    return out


def _inside(block: int, max_distance: int) -> int:
    """The bits of a block that is left out; none for an even distance."""
    return ((1 << BLOCK) - 1) << (BLOCK * block) if max_distance % 2 else 0


def _bucket_links(members: list[int], variant: int, block: int, max_distance: int) -> set[tuple[int, int]]:
    """Links that join what a bucket of three or more shows to be close.

    Outside the block, members differ by at most an even number of bits below
    the maximum. So members alike inside it link, as do those one bit apart
    there. If all differing bits lie inside, the rest equals the variant.
    """
    inside = _inside(block, max_distance)
    bits = [1 << i for i in range(64) if inside >> i & 1]
    first: dict[int, int] = {}
    links = {(first.setdefault(m & inside, m), m) for m in sorted(members)}
    links |= {(m, first[x ^ b]) for x, m in first.items() for b in bits if x ^ b in first}
    centre = {m & inside: m for m in members if m & ~inside & ALL == variant}
    if max_distance == 3 and len(centre) > 1:
        steps = [sum(c) for n in (2, 3) for c in combinations(bits, n)]
        links |= {(m, centre[x ^ s]) for x, m in centre.items() for s in steps if x ^ s in centre}
    return {(a, b) for a, b in links if a != b}


def close_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within `max_distance` (0 to 3) bits, directly or in valid steps.

    `prints` has one column, fingerprint, without repeats.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[b.column(i).to_numpy() for i in range(3)] for b in batches]
        if not held:
            return
        blocks, variants, members = (np.concatenate(x) for x in zip(*held))
        found = [np.empty((0, 2), np.uint64)]
        for block in np.unique(blocks).tolist():
            own = blocks == block
            order = np.argsort(variants[own], kind="stable")
            v, m = variants[own][order].view(np.uint64), members[own][order].view(np.uint64)
            starts = np.flatnonzero(np.r_[True, v[1:] != v[:-1]])
            sizes = np.diff(np.r_[starts, len(v)])
            pairs = starts[sizes == 2]
            found.append(np.stack([m[pairs], m[pairs + 1]], axis=1))
            for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                links = _bucket_links(m[at : at + size].tolist(), int(v[at]), block, max_distance)
                found.append(np.array(sorted(links), np.uint64).reshape(-1, 2))
        links = np.sort(np.concatenate(found), axis=1)
        links = links[np.bitwise_count(links[:, 0] ^ links[:, 1]) <= max_distance]
        links = np.unique(links, axis=0).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    variants = F.array(
        *[
            F.struct(F.lit(block).alias("block"), F.lit(_signed(keep)).alias("keep"), F.lit(_signed(flip)).alias("flip"))
            for block, keep, flip in ball(max_distance)
        ]
    )
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prints.select("fingerprint", F.explode(variants).alias("v"))
        .select(
            "v.block",
            F.col("fingerprint").bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.flip")).alias("variant"),
            "fingerprint",
        )
        .repartition(parts, "variant")
        .mapInArrow(meet, "a long, b long")
    )


def near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long, component_id) for every row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links reach, the document's own
    included. Null text counts as empty; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least"
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """`docs` without the documents whose group has a smaller doc_id, and the same columns.

    Rows that share a doc_id are one document, which stays if it is the first of
    any group that they belong to.
    """
    dropped = (
        near_copies(docs, shingle, max_distance)
        .groupBy("doc_id").agg(F.max("component_id").alias("component_id"))
        .where(F.col("component_id") < F.col("doc_id"))
        .select(F.col("doc_id").alias("dropped_id"))
    )
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")

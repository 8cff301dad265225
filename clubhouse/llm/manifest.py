"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows become leaves, in order within their language. Runs of eight digests are
hashed together until one is left for each language, and these in the same way
until one, the root, is left for the table. Under the manifest's folder lie

    leaves/   a row each: its digest, and its place (tree, place)
    nodes/    a row for every run of digests, which is found from the place of any
              node in it: (tree, level, place div 8)
    trees/    a row for every language: the digest over its rows

To check rows, a recursive query climbs from every leaf to the root. At each level
it takes the run that the node lies in, puts the node's recomputed digest in its
place and hashes the run; the others in the run are the node's siblings.

Upper nodes lie above very many leaves. They are stored once for every 4096
leaves below them, and the climb joins on that block too, so no key is hot.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubhouse.operators.identity import number_rows
from clubhouse.operators.sizing import measured_side
from clubhouse.sources.club import scratch_path

RUN = 8
#: Levels below a block's top; a block has RUN ** BLOCK leaves.
BLOCK = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined strings, as 32 bytes."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hex_text(value: Column) -> Column:
    return F.lower(F.hex(value))


def row_digest(columns: list[Column]) -> Column:
    """The leaf of a row: every value as its length in bytes, a colon and the value; '-' for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _joined(run: Column) -> Column:
    """The digests of a run of (place, digest), in order of place."""
    return F.aggregate(F.sort_array(run), F.lit(b""), lambda all_, x: F.concat(all_, x["digest"]))


def _up(nodes: DataFrame) -> DataFrame:
    """The runs over `nodes` (tree, rows, place, size, digest) of trees that still have several nodes."""
    return (
        nodes.where(F.col("size") > 1)
        .groupBy("tree", F.shiftright("place", 3).alias("place"))
        .agg(F.max("rows").alias("rows"), F.max(F.ceil(F.col("size") / RUN)).alias("size"), _joined(F.collect_list(F.struct("place", "digest"))).alias("run"))
        .withColumn("digest", digest(hex_text(F.col("run"))))
    )


def _in_order(leaves: DataFrame, path: str) -> DataFrame:
    """`leaves` with the place of each in its language, from 0; written, so that places stay as they are."""
    spark = leaves.sparkSession
    order = ["lang", "doc_id", "leaf"]
    at = F.monotonically_increasing_id()
    (
        leaves.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id()).withColumn("at", at).write.parquet(path)
    )
    ordered = spark.read.parquet(path)
    parts = ordered.groupBy("lang", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("lang").orderBy("part")
    parts = parts.select(
        F.col("lang").alias("of"), F.col("part").alias("p"),
        (F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("lang")).alias("size"),
    )
    return (
        ordered.join(measured_side(parts), F.col("lang").eqNullSafe(F.col("of")) & (F.col("part") == F.col("p")))
        .withColumn("place", F.col("at") + F.col("shift")).drop("of", "p", "part", "at", "shift")
    )


def build(docs: DataFrame, path: str, presented: Column | None = None) -> str:
    """Write the manifest of `docs` (FIELDS) to `path`, and return its root, 64 hex digits.

    `presented` is the text that is to be checked later against the manifest, by
    default the text itself; its digest is kept with the leaf.

    Rows with equal ids stand in the order of their digests; null ids and
    languages come first. A language with one row has that leaf for its tree, and
    an empty table has the digest of an empty text for its root. Texts never leave
    the task that reads them. Columns beyond FIELDS are not read.
    """
    spark = docs.sparkSession
    stored = [F.col(c) for c in FIELDS]
    now = row_digest([*stored[:-1], F.col("text") if presented is None else presented])
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", row_digest(stored).alias("leaf"), now.alias("now"))
    scratch = scratch_path(spark, "manifest")
    leaves.write.parquet(f"{scratch}/rows")
    placed = _in_order(spark.read.parquet(f"{scratch}/rows"), f"{scratch}/ordered")
    langs = placed.groupBy("lang").agg(F.max("size").alias("size"))
    trees = number_rows(langs, ["lang"], name="tree").select(F.col("lang").alias("of"), "tree")
    placed.join(measured_side(trees), F.col("lang").eqNullSafe(F.col("of"))).drop("of").write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")

    def levels(nodes: DataFrame, name: str) -> list[DataFrame]:
        """`nodes`, the runs over them, the runs over those, up to one for each tree."""
        found = [nodes]
        most = nodes.agg(F.max("size")).first()[0] or 0
        while most > 1:
            most = -(-most // RUN)
            place = f"{scratch}/{name}-{len(found)}"
            _up(found[-1]).write.parquet(place)
            found.append(spark.read.parquet(place))
        return found

    def tops(found: list[DataFrame]) -> DataFrame:
        """The one digest left for each tree, and the level at which it stands."""
        last = [f.where(F.col("size") == 1).select("tree", "rows", "digest", F.lit(i).alias("height")) for i, f in enumerate(found)]
        return reduce(DataFrame.unionByName, last)

    below = levels(leaves.select("tree", F.col("size").alias("rows"), "place", "size", F.col("leaf").alias("digest")), "language")
    tops(below).write.parquet(f"{path}/trees")
    trees = spark.read.parquet(f"{path}/trees")
    count = F.lit(trees.count())
    above = levels(
        trees.select(F.lit(0).alias("tree"), count.alias("rows"), (F.col("tree") - 1).alias("place"), count.alias("size"), "digest"), "table"
    )
    root = tops(above).first()

    # every run is stored once for each block of leaves below it; a slot is the place of a language's digest in its run
    last_block = F.floor((F.col("rows") - 1) / RUN**BLOCK)
    stored = [spark.createDataFrame([], "tree long, level int, place long, block long, slot int, run binary")]
    for level, runs in enumerate(below[1:], 1):
        blocks = F.array(F.shiftright("place", 3 * (BLOCK - level))) if level <= BLOCK else F.sequence(
            F.col("place") * RUN ** (level - BLOCK), F.least((F.col("place") + 1) * RUN ** (level - BLOCK) - 1, last_block)
        )
        stored.append(
            runs.select("tree", F.lit(level).alias("level"), "place", F.explode(blocks).alias("block"), F.lit(None).cast("int").alias("slot"), "run")
        )
    for up, runs in enumerate(above[1:], 1):
        own = trees.withColumn("at", F.shiftright(F.col("tree") - 1, 3 * (up - 1)))
        stored.append(
            own.join(runs.select(F.col("place").alias("over"), "run"), F.shiftright("at", 3) == F.col("over"))
            .select(
                "tree", (F.col("height") + up).alias("level"), F.lit(0).cast("long").alias("place"),
                F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"), (F.col("at") % RUN).cast("int").alias("slot"), "run",
            )
        )
    reduce(DataFrame.unionByName, stored).write.parquet(f"{path}/nodes")
    return root.digest.hex() if root else hashlib.sha256().hexdigest()


#: From every leaf to the root. A row of the result is one step: the siblings met there, and the digest after it.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT tree, place AS leaf_place, place, shiftright(place, 12) AS block, 0 AS level,
         now AS folded, X'' AS siblings, doc_id, leaf
  FROM {leaves}
  UNION ALL
  SELECT c.tree, c.leaf_place, n.place, c.block, n.level,
         unhex(sha2(lower(hex(overlay(n.run PLACING c.folded FROM 32 * coalesce(n.slot, c.place % 8) + 1 FOR 32))), 256)),
         overlay(n.run PLACING X'' FROM 32 * coalesce(n.slot, c.place % 8) + 1 FOR 32),
         CAST(NULL AS BIGINT), CAST(NULL AS BINARY)
  FROM climb c JOIN {nodes} n
    ON n.tree = c.tree AND n.block = c.block AND n.level = c.level + 1 AND n.place = shiftright(c.place, 3)
)
SELECT * FROM climb
"""


def check(spark, path: str, root: str) -> DataFrame:
    """Prove every leaf of the manifest under `path` against `root`.

    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified), a row for
    every leaf. subroot is the digest of its language, proof_sha256 that of all
    siblings on its way up, folded_root what the presented row leads to; verified
    says whether that is the root.
    """
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    steps = spark.sql(CLIMB_SQL, leaves=spark.read.parquet(f"{path}/leaves"), nodes=spark.read.parquet(f"{path}/nodes"))
    ways = steps.groupBy("tree", "leaf_place").agg(
        F.max("doc_id").alias("doc_id"), F.max("leaf").alias("leaf"),
        F.sort_array(F.collect_list(F.struct("level", "siblings", "folded"))).alias("way"),
    )
    siblings = F.aggregate("way", F.lit(b""), lambda all_, x: F.concat(all_, x["siblings"]))
    folded = hex_text(F.element_at("way", -1)["folded"])
    trees = spark.read.parquet(f"{path}/trees").select("tree", hex_text(F.col("digest")).alias("subroot"))
    proved = ways.join(trees, "tree").select(
        "doc_id", hex_text(F.col("leaf")).alias("leaf"), "subroot", F.lit(root).alias("root"),
        F.sha2(hex_text(siblings), 256).alias("proof_sha256"), folded.alias("folded_root"), (folded == root).alias("verified"),
    )
    out = scratch_path(spark, "proofs")
    try:
        spark.conf.set(limit, "-1")  # the climb has a row for every leaf and level
        proved.write.parquet(out)
    finally:
        spark.conf.set(limit, before)
    return spark.read.schema(proved.schema).parquet(out)

"""Writing token ids in training order, as shards of fixed-stride records.

Every document's token sequence gets a slot in a global order by a keyed
permutation of 0 .. n-1: a Feistel network over the next power of four, walked
on until it lands inside. Equal runs of slots form shards. Each shard is written
by one task: its sequences in slot order, an end mark after each, cut into
records of a fixed number of 16-bit ids. Record r of a shard starts at byte
r * 2 * record, so a trainer reads on from any record, and knows the next shard.

Texts are shuffled once, and encoded by the task that writes them. Spark
commits the shards, so a lost executor leaves no partial file behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.byte_bpe import LONG_GAP, ByteBpe, shared_model
from clubhouse.llm.documents import as_strings, numbered, slices
from clubhouse.sources.club import scratch_path

RECORD = 1024
END = 50256
FILLER = 0xFFFF
ROUNDS = 6


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each index in a keyed permutation of 0 .. n-1."""
    half = max(1, -(-max(n - 1, 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for r in range(ROUNDS):
            x = right + np.uint64((key * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) & ((1 << 64) - 1))
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
            left, right = right, left ^ ((x ^ (x >> np.uint64(31))) & low)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def sequence(bpe: ByteBpe, text: str) -> np.ndarray:
    """The text's token ids and an end mark, as 16-bit ids."""
    if LONG_GAP.search(text):
        ids = np.frombuffer(bpe.encode([text])[0], "<u4")
    else:
        ids = np.array(bpe.library.encode_ordinary(text), "<u4")
    return np.append(ids, END).astype("<u2")


def write_in_training_order(docs: DataFrame, ranks: str, path: str, key: int = 42, per_shard: int = 4096) -> DataFrame:
    """Write all rows of `docs` (doc_id, text) to `path`, and return (doc_id, slot, shard), one row a document.

    Shards lie at shard=<number>/ under `path`, in slot order, `per_shard`
    documents each. The last record of a shard is filled up with 65535.
    Null text counts as empty: an end mark alone. An empty table writes nothing.
    """
    model = shared_model(docs.sparkSession, ranks)
    if model().library.max_token_value >= FILLER:
        raise ValueError("the tokenizer has ids beyond 16 bits")
    rows, n = numbered(docs)

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), n, key))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held)
            ids = np.concatenate([ids, np.full(-len(ids) % RECORD, FILLER, "<u2")])
            return pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([shard])], names=["records", "shard"])

        for batch in batches:
            for part in slices(batch, "text"):
                for own, text in zip(part.column("shard").to_pylist(), as_strings(part.column("text"))):
                    if own != shard and held:
                        yield row()
                        held = []
                    shard = own
                    held.append(sequence(model(), text))
        if held:
            yield row()

    shards = max(1, -(-n // per_shard))
    placed = rows.withColumn("slot", slot("row"))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard))
    (
        placed.select("text", "slot", "shard")
        .repartitionByRange(shards, "shard")
        .sortWithinPartitions("shard", "slot")
        .mapInArrow(write, "records binary, shard long")
        .select(F.col("records").cast("string").alias("value"), "shard")
        .write.partitionBy("shard").text(path)
    )
    return placed.select("doc_id", "slot", "shard")


def read_sequences(spark, path: str, per_shard: int = 4096) -> DataFrame:
    """(slot, shard, first_token, n_tokens, ids_sha256) of every sequence written to `path`.

    first_token is its place in the shard, so its record is first_token div the
    record length. The digest is of little-endian unsigned 16-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, shard in zip(batch.column("content"), batch.column("shard").to_pylist()):
                data = content.as_py()
                ids = np.frombuffer(data, "<u2", len(data) // (2 * RECORD) * RECORD)
                ends = np.flatnonzero(ids == END)
                starts = np.r_[0, ends[:-1] + 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard * per_shard + np.arange(len(ends))),
                        pa.array(np.full(len(ends), shard)),
                        pa.array(starts),
                        pa.array(ends - starts),
                        pa.array([hashlib.sha256(ids[a:b].tobytes()).hexdigest() for a, b in zip(starts, ends)], pa.string()),
                    ],
                    names=["slot", "shard", "first_token", "n_tokens", "ids_sha256"],
                )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    shard = F.regexp_extract("path", r"/shard=(\d+)/", 1).cast("long").alias("shard")
    return files.where(F.col("length") > 1).select("content", shard).mapInArrow(
        run, "slot long, shard long, first_token long, n_tokens long, ids_sha256 string"
    )

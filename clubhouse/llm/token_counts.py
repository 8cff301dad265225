"""Token counts through a cache keyed by content and tokenizer digests.

A count depends on the text and the tokenizer's version only. The cache is a
Parquet table of (content, tokenizer, n_tokens). A run joins its documents'
digests to it, encodes each distinct text that is missing once, appends the new
counts, and then reads every document's count from the cache. Appends are
committed by Spark as a whole; a text entered by two runs at once counts once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clubhouse.llm.byte_bpe import LONG_GAP, PIECES, WIDE_GAP
from clubhouse.llm.documents import as_strings, slices
from clubhouse.sources.club import scratch_path

REMEMBERED = 250_000
#: Texts encoded at once. The library's results are many times larger than the texts.
AT_ONCE = 2000
SCHEMA = "content binary, tokenizer string, n_tokens long"

#: Byte-level definitions write printable Latin-1 bytes as themselves, and the others as characters from 256 on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SIGNS = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}


def merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Every token's place in the order of merges, or None where these ranks alone would not give the same tokens.

    A definition lists the pairs that merge; by ranks, any two tokens merge that
    make a third. Both come to the same if text is cut by PIECES, every token
    is made by one merge of earlier tokens, and its own text encodes to it.
    """
    whole = json.loads(definition)
    model, cut = whole["model"], whole.get("pre_tokenizer") or {}
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if model.get("type") != "BPE" or any(model.get(k) for k in options) or whole.get("normalizer"):
        return None
    if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space", True) or not cut.get("use_regex", True):
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = {token: i for i, token in enumerate([*SIGNS, *map("".join, merges)])}
    encode = Tokenizer.from_str(definition).model.tokenize
    same = (
        len(order) == len(SIGNS) + len(merges)
        and all(order.get(part, len(order)) < order[a + b] for a, b in merges for part in (a, b))
        and all(token in model["vocab"] and len(encode(token)) == 1 for token in order)
    )
    return {bytes(map(SIGNS.__getitem__, token)): i for token, i in order.items()} if same else None


class Counter:
    """Counts tokens as the `tokenizers` library has them by default, without added special tokens.

    With the definition's merge ranks, the faster tiktoken library counts them,
    except in texts that hold a special token or a very long gap.

    Otherwise, for tokenizers that start a piece at every space before another
    character, what lies between such spaces is counted once and remembered
    within a bound.
    """

    def __init__(self, definition: str, ranks: dict[bytes, int] | None):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_rank = ranks and tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def _count(self, texts: list[str]) -> list[int]:
        return [
            len(e)
            for i in range(0, len(texts), AT_ONCE)
            for e in self.tokenizer.encode_batch_fast(texts[i : i + AT_ONCE], add_special_tokens=False)
        ]

    def counts(self, texts: list[str]) -> list[int]:
        if not self.by_rank:
            return self._count_spans(texts)
        apart = [i for i, t in enumerate(texts) if LONG_GAP.search(t) or any(s in t for s in self.special)]
        counted = dict(zip(apart, self._count_spans([texts[i] for i in apart])))
        return [counted[i] if i in counted else len(self.by_rank.encode_ordinary(t)) for i, t in enumerate(texts)]

    def _count_spans(self, texts: list[str]) -> list[int]:
        whole = [i for i, t in enumerate(texts) if WIDE_GAP.search(t)]
        cut = [t.split(" ") for t in texts]
        for i in whole:
            cut[i] = [""]
        new = list(set().union(*(parts[1:] for parts in cut)) - self.known.keys())
        self.known.update(zip(new, self._count([" " + p for p in new])))
        heads = self._count([parts[0] for parts in cut])
        out = [head + sum(map(self.known.__getitem__, parts[1:])) for head, parts in zip(heads, cut)]
        for i, n in zip(whole, self._count([texts[i] for i in whole])):
            out[i] = n
        if len(self.known) > REMEMBERED:
            for span in new:
                del self.known[span]
        return out


_COUNTERS: dict[str, Counter] = {}


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of `docs` (doc_id, text).

    `tokenizer` is the path of a byte-level BPE definition (.json); `cache` the
    folder of the cache, by default a fresh one under the checkpoint folder.
    Null text counts as empty: no bytes, no tokens.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    sent = spark.sparkContext.broadcast((definition, merge_ranks(definition)))
    cache = cache or scratch_path(spark, "token-counts")
    spark.createDataFrame([], SCHEMA).coalesce(1).write.mode("append").parquet(cache)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        if version not in _COUNTERS:
            _COUNTERS[version] = Counter(*sent.value)
        for batch in batches:
            for part in slices(batch, "text", 1_000_000):
                counts = _COUNTERS[version].counts(as_strings(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("content"), pa.array([version] * len(counts)), pa.array(counts, pa.int64())],
                    names=["content", "tokenizer", "n_tokens"],
                )

    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias("content")
    known = spark.read.schema(SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    missing = docs.select(content, text.alias("text")).join(known, "content", "left_anti").dropDuplicates(["content"])
    missing.mapInArrow(run, SCHEMA).write.mode("append").parquet(cache)
    counted = (
        spark.read.schema(SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        .groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return (
        docs.select(F.col("doc_id").cast("long"), content, F.octet_length(text).cast("long").alias("n_bytes"))
        .join(counted, "content")
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )

"""Tokenizing, counting and writing token ids, against the tokenizer libraries and round trips."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from clubhouse.llm import byte_bpe, queries, token_counts, training_order
from clubhouse.llm.documents import read_documents
from clubhouse.sources.club import scratch_path
from tests.conftest import SMALL
from tests.llm.rows import ODD_TEXTS, odd_documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


def _library(path):
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


def _texts():
    rng = random.Random(5)
    signs = ["a", "B", "é", " ", " ", "\n", "\t", "'s", "'", "1", "23", "!", " ", " ", "漢", "\x1c", "\x85", "🙂"]
    return [prose(rng, 200), *("".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(3000)), "ab" * 3000]


def test_encoding_equals_the_library_and_decodes_back():
    with open(RANKS, "rb") as f:
        bpe = byte_bpe.ByteBpe(f.read())
    library = _library(RANKS)
    texts = [t or "" for t in ODD_TEXTS] + _texts()
    for text, ids in zip(texts, bpe.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text[:80]
        assert bpe.decode(ids) == text.encode()


def test_encode_documents_on_odd_rows(spark):
    docs = odd_documents(spark)
    library = _library(RANKS)
    got = byte_bpe.encode_documents(docs, RANKS).collect()
    want = []
    for r in docs.collect():
        ids = library.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), np.array(ids, "<u4").tobytes(), (r.text or "").encode()))
    assert Counter((i, n, bytes(ids), bytes(text)) for i, n, ids, text in got) == Counter(want)
    assert byte_bpe.encode_documents(docs.limit(0), RANKS).count() == 0
    folder = scratch_path(spark, "test-docs")
    docs.write.parquet(f"{folder}/documents.parquet")
    digests = Counter(map(tuple, queries.encode_documents(spark, folder).collect()))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert digests == Counter((i, n, sha(ids), sha(text)) for i, n, ids, text in want)


def test_pipeline_result_holds_ids_and_text(spark):
    rows = corpus_pipeline.run(spark, SMALL).collect()
    library = _library(RANKS)
    assert rows and any(r.n_tokens for r in rows)
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, SMALL).collect()}
    for r in rows:
        assert bytes(r.decoded).decode() == texts[r.doc_id]
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])


def test_pipeline_goes_on_after_its_last_complete_stage(spark, monkeypatch):
    calls = []

    def first(spark, docs, folder):
        calls.append("first")
        return docs.select("doc_id")

    def second(spark, docs, folder):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped")
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first stage", first), ("second stage", second)])
    root = scratch_path(spark, "test-corpus")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, SMALL, root)
    assert corpus_pipeline.run(spark, SMALL, root).count() == read_documents(spark, SMALL).count()
    assert calls == ["first", "second", "second"]


def test_token_counts_equal_the_library_and_use_the_cache(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = odd_documents(spark, [(100 + i, t, None, "a") for i, t in enumerate(_texts()[:400])])
    cache = scratch_path(spark, "test-counts")
    got = sorted(map(tuple, token_counts.count_tokens(docs, path, cache).collect()), key=str)
    want = []
    for r in docs.collect():
        n = len(library.encode(r.text or "", add_special_tokens=False))
        want.append((r.doc_id, len((r.text or "").encode()), n, n > 1024))
    assert got == sorted(want, key=str)
    stored = spark.read.parquet(cache).count()
    assert stored == docs.fillna("", ["text"]).select("text").distinct().count()
    assert token_counts.count_tokens(docs, path, cache).count() == docs.count()
    assert spark.read.parquet(cache).count() == stored
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def _definition():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_counting_by_ranks_equals_the_library_and_remembers_nothing():
    counter = token_counts.Counter(_definition(), token_counts.merge_ranks(_definition()))
    library = Tokenizer.from_str(_definition())
    signs = [chr(c) for c in range(0, 0x110000, 23) if not 0xD800 <= c < 0xE000]
    texts = _texts() + [f"a{c}b 1{c}2 !{c}? {c} {c}{c} " for c in signs]
    want = [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert counter.counts(texts) == want
    assert not counter.known
    apart = ["", "a <|endoftext|> b<|endoftext|>", "a" + " " * 60_000 + "b", "<|endoftext"]
    assert counter.counts(apart) == [len(library.encode(t, add_special_tokens=False)) for t in apart]


def test_definitions_that_ranks_do_not_cover_are_counted_by_the_library():
    """Small definitions made up for this test: "abc" is a token, but "bc" merges first and leaves "a" alone."""
    plain = json.loads(_definition())
    signs = {sign: i for i, sign in enumerate(token_counts.SIGNS)}
    cases = [([["a", "b"], ["ab", "c"]], True), ([["b", "c"], ["a", "b"], ["ab", "c"]], False), ([["ab", "c"], ["a", "b"]], False)]
    for merges, by_rank in cases:
        vocab = signs | {a + b: len(signs) + i for i, (a, b) in enumerate(merges)}
        for prefix in (False, True):
            cut = plain["pre_tokenizer"] | {"add_prefix_space": prefix}
            own = json.dumps(plain | {"added_tokens": [], "pre_tokenizer": cut, "model": plain["model"] | {"vocab": vocab, "merges": merges}})
            ranks = token_counts.merge_ranks(own)
            assert (ranks is not None) == (by_rank and not prefix)
            texts = ["abc", "xabcab", "bcabc"]
            want = [len(Tokenizer.from_str(own).encode(t, add_special_tokens=False)) for t in texts]
            assert token_counts.Counter(own, ranks).counts(texts) == want


def test_permutation_is_a_bijection():
    for n in (1, 2, 3, 5, 64, 1000, 4097):
        slots = training_order.permute(np.arange(n), n, 7)
        assert sorted(slots.tolist()) == list(range(n))
    assert training_order.permute(np.arange(1000), 1000, 7).tolist() != training_order.permute(np.arange(1000), 1000, 8).tolist()


def test_sequences_with_long_white_space():
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:
        bpe = byte_bpe.ByteBpe(f.read())
    for text in ("", "a b", "a" + " " * 40_000 + "b", "a" + " " * 1_500_000 + "b"):
        *ids, end = training_order.sequence(bpe, text).tolist()
        assert end == training_order.END and bpe.decode(np.array(ids, "<u4").tobytes()) == text.encode()


def test_shards_give_back_every_sequence(spark):
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    docs = odd_documents(spark, [(100 + i, t, None, "a") for i, t in enumerate(_texts()[:200])])
    staged = scratch_path(spark, "test-docs")
    docs.write.parquet(staged)
    docs, path = spark.read.parquet(staged), scratch_path(spark, "test-shards")
    slots = training_order.write_in_training_order(docs, ranks, path, per_shard=50).collect()
    assert sorted(r.slot for r in slots) == list(range(docs.count()))
    library, texts = _library(ranks), {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, set()).add(
            hashlib.sha256(np.array(library.encode_ordinary(r.text or ""), "<u2").tobytes()).hexdigest()
        )
    read = {r.slot: r for r in training_order.read_sequences(spark, path, 50).collect()}
    assert len(read) == len(slots)
    assert all(read[r.slot].ids_sha256 in texts[r.doc_id] and read[r.slot].shard == r.shard for r in slots)
    sizes = [r.length for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).collect()]
    assert all(s % (2 * training_order.RECORD) == 1 for s in sizes if s > 1)  # one byte ends each file


def test_writing_no_documents(spark):
    path = scratch_path(spark, "test-shards")
    ranks = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    slots = training_order.write_in_training_order(odd_documents(spark).limit(0), ranks, path)
    assert slots.count() == 0 and training_order.read_sequences(spark, path).count() == 0

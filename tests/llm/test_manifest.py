"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clubhouse.llm import manifest
from clubhouse.llm.documents import LOWER, UPPER
from tests.llm.rows import odd_documents, prose


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(r, text):
    values = (r.doc_id, r.source, r.lang, r.n_chars, text)
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _slow_check(rows, present):
    groups = defaultdict(list)
    for r in rows:
        groups[r.lang].append(r)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    for group in groups.values():
        group.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, _leaf(r, r.text)))
    trees = {lang: _levels([_leaf(r, r.text) for r in groups[lang]]) for lang in langs}
    top = _levels([trees[lang][-1][0] for lang in langs])
    for number, lang in enumerate(langs):
        for place, r in enumerate(groups[lang]):
            folded, siblings = _leaf(r, present(r)), []
            for levels, at in ((trees[lang], place), (top, number)):
                for level in levels[:-1]:
                    own, run = at % 8, level[at // 8 * 8 : at // 8 * 8 + 8]
                    siblings += run[:own] + run[own + 1 :]
                    folded = _hash(*run[:own], folded, *run[own + 1 :])
                    at //= 8
            root = top[-1][0]
            yield r.doc_id, trees[lang][0][place], trees[lang][-1][0], root, _hash(*siblings), folded, folded == root


def _check(spark, docs, path, presented=None):
    return manifest.check(spark, str(path), manifest.build(docs, str(path), presented))


def test_proofs_match_a_plain_tree(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    langs = [f"l{i}" for i in range(11)] + ["en"] * 20 + [None]
    docs = odd_documents(spark, [(100 + i, prose(rng, 5).title(), rng.choice(langs), "a") for i in range(700)])
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    presented = F.when(altered, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))

    def present(r):
        lower = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.text is not None
        return re.sub("[A-Z]", lambda m: m.group().lower(), r.text) if lower else r.text

    want = Counter(_slow_check(docs.collect(), present))
    assert Counter(map(tuple, _check(spark, docs, tmp_path / "a", presented).collect())) == want
    assert {w[-1] for w in want} == {True, False}
    monkeypatch.setattr(manifest, "BLOCK", 1)  # upper nodes are stored for many blocks
    monkeypatch.setattr(manifest, "CLIMB_SQL", manifest.CLIMB_SQL.replace("shiftright(place, 12)", "shiftright(place, 3)"))
    assert Counter(map(tuple, _check(spark, docs, tmp_path / "b", presented).collect())) == want


def test_small_tables(spark, tmp_path):
    docs = odd_documents(spark)
    one = docs.where("doc_id = 5").limit(1)
    (row,) = _check(spark, one, tmp_path / "one").collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == hashlib.sha256().hexdigest()
    assert _check(spark, docs.limit(0), tmp_path / "none").count() == 0

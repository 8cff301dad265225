"""Personal data, quality scores, quality rules and source mixing."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubhouse.llm import personal_data, quality_compression, quality_ngrams, source_mixing
from tests.conftest import DATA_DIR
from tests.llm.rows import odd_documents, prose

SLOW = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _slow_spans(text):
    out = []
    for kind, pattern in SLOW.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], list(SLOW).index(s[0])))


def _invented_data(rng):
    """Random strings in the alphabet of the patterns; any address or number in them is made up for this test."""
    signs = ["a", "b@", "c.d", "@", ".", "_", "-", " ", "+1", "(", ")", "12", "7", "255.", "1.2.3.4", "4111 1111 1111 1111", "\n", "é"]
    return "".join(rng.choices(signs, k=rng.randint(1, 30)))


def test_patterns_match_plain_regular_expressions():
    rng = random.Random(6)
    for _ in range(6000):
        text = _invented_data(rng)
        assert personal_data.pattern_spans(text) == _slow_spans(text), text


def test_personal_data_of_odd_rows(spark):
    rng = random.Random(8)
    docs = odd_documents(spark, [(100 + i, f"{prose(rng, 5)} {_invented_data(rng)} {prose(rng, 5)}", None, "a") for i in range(200)])
    field = personal_data.train(docs)
    got = personal_data.find_personal_data(docs, field).collect()
    want = []
    for r in docs.collect():
        spans = _slow_spans(r.text or "")
        kinds = Counter(s[0] for s in spans)
        want.append((r.doc_id, *(kinds[k] for k in SLOW), hashlib.sha256(personal_data.written(spans).encode()).hexdigest()))
        texts = [g.spans.split(",") for g in got if g.doc_id == r.doc_id]
        assert any(set(filter(None, personal_data.written(spans).split(","))) <= set(t) for t in texts)
    assert Counter(tuple(r)[:6] for r in got) == Counter(want)
    none = docs.limit(0)
    assert personal_data.find_personal_data(none, personal_data.train(none)).count() == 0


def test_field_finds_what_the_patterns_miss():
    rng = random.Random(9)
    phone = lambda: f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"  # made-up numbers
    texts = [f"{prose(rng, 6)} {rng.choice([phone(), 'version 2.0', f'in {rng.randint(1900, 2020)}'])} {prose(rng, 6)}" for _ in range(400)]
    field = personal_data.train_field(*personal_data.tagged_words(texts))
    odd = "call (212) 555-0199 or read version 2.0 from 1999"
    found = personal_data.added_spans([odd], [personal_data.pattern_spans(odd)], field)[0]
    assert [odd[a:b] for kind, a, b in found if kind == "phone"] == ["(212) 555-0199"]
    assert len(found) == 1


def test_shape_covers_long_words():
    assert personal_data.shape("漢" * 200 + "(212)555-0199") == "a(999)999-9999"  # a made-up number
    assert personal_data.shape("x" * 90 + "@" + "7" * 30) == "a@" + "9" * 20


def test_compression_score_on_held_out_documents(spark):
    docs, labels = (spark.read.parquet(str(DATA_DIR / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels"))
    scored = quality_compression.score_documents(docs, quality_compression.train(docs, labels))
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    for quality in (0, 1):
        own = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(own) / len(own) > 0.95


def test_compression_score_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(14)], "doc_id long, quality int, toxic int")
    model = quality_compression.train(docs, labels)
    rows = quality_compression.score_documents(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert quality_compression.keep_good(docs, model, 0.0).collect() == docs.collect()
    untrained = quality_compression.train(docs, labels.limit(0))
    assert {r.score for r in quality_compression.score_documents(docs, untrained).collect()} == {0.5}


def _slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_rule_counts_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        lines = [prose(rng, rng.randint(1, 12)) + rng.choice(["", " #|", " <b>&"]) for _ in range(rng.randint(1, 8))]
        rows.append((100 + i, "\n".join(lines + rng.choices(lines, k=rng.randint(0, 3))), None, "a"))
    docs = odd_documents(spark, rows)
    trusted = spark.createDataFrame([(100 + i,) for i in range(0, 120, 2)], "doc_id long")
    got = quality_ngrams.judge_documents(docs, trusted).collect()
    want = Counter((r.doc_id, *_slow_counts(r.text or "")) for r in docs.collect())
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r.kept and r.base_failed for r in got)
    alone = quality_ngrams.judge_documents(docs, trusted.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in alone)
    assert quality_ngrams.judge_documents(docs.limit(0), trusted).count() == 0


def test_ratio_tells_trusted_from_other_text(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 80) if i % 2 else " ".join(f"{prose(rng, 1)}&&&" for _ in range(80)), None, "a") for i in range(100, 700)]
    docs = odd_documents(spark, rows)
    trusted = spark.createDataFrame([(i,) for i in range(101, 400, 2)], "doc_id long")
    kept = {r.doc_id: r.kept for r in quality_ngrams.judge_documents(docs, trusted).collect()}
    assert sum(kept[i] for i in range(401, 700, 2)) > 140 and sum(kept[i] for i in range(400, 700, 2)) < 10


def test_threshold_covers_all_trusted_texts_left_out_of_the_counts(spark):
    labels = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert quality_ngrams.pick_trusted(labels).count() == 50_000
    rng = random.Random(2)
    docs = odd_documents(spark, [(i, prose(rng, 40), None, "a") for i in range(100, 700)])
    trusted = spark.range(100, 500).withColumnRenamed("id", "doc_id")
    counted, left_out = ({r.doc_id for r in part.collect()} for part in quality_ngrams.split_trusted(trusted, 20))
    assert len(counted) == 20 and counted | left_out == set(range(100, 500)) and not counted & left_out
    got = [r for r in quality_ngrams.judge_documents(docs, trusted, lost=0.1, most=20).collect() if not r.base_failed]
    least = np.percentile([r.ratio for r in got if r.doc_id in left_out], 10)
    assert all(r.kept == (r.ratio >= least) for r in got if abs(r.ratio - least) > 1e-12)


def _slow_targets(sizes, share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        over = {s for s in free if rate * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: rate * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    names = ["b", "a", "é", "z", "Z", None, "c"]
    rows = [(i, prose(rng, rng.randint(0, 30)), None, rng.choices(names, [60, 9, 1, 5, 20, 2, 2])[0]) for i in range(100, 12_000)]
    docs = odd_documents(spark, rows)
    sizes, largest = defaultdict(int), 0
    for r in docs.collect():
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] += n
        largest = max(largest, n if r.doc_id != 7 else 0)
    got = source_mixing.mix_sizes(docs).withColumnRenamed("doc_id", "d").collect()
    want = _slow_targets(sizes)
    assert dict({(r.source_size, r.target) for r in got}) == pytest.approx({sizes[s]: t for s, t in want.items()})
    taken = defaultdict(int)
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source_size] += r.taken
    by_size = {sizes[s]: t for s, t in want.items()}
    assert all(abs(taken[n] - t) <= (60_000 if n == sizes["b"] else largest + 1) for n, t in by_size.items())
    assert sorted(map(str, got)) == sorted(map(str, source_mixing.mix_sizes(docs).withColumnRenamed("doc_id", "d").collect()))
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[r.d] == r.copies for r in got if r.d is not None and r.d >= 100)
    assert source_mixing.mix_sizes(docs.limit(0)).count() == 0

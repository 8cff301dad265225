"""License notices against a plain search for phrases, and against altered notices."""

from __future__ import annotations

import random
import re
from collections import Counter

from clubhouse.llm import licenses
from tests.llm.rows import odd_documents, prose
from tests.test_plans import plan_text

ODD = [
    "Under the MIT License. under the mit license", "under the under the mit license cc by nc by nc cc-by-nc", "CC BY-NC 4.0",
    "apache license, version 2", "Apache License, Version 20", "apache license version", "cc byé nc", "under the MİT license",
    "apache Kicense version 2", "cc by nc " * 400, "mit license", "cc by",
]


def _slow(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    places = [
        (i, label) for label, phrase in licenses.PHRASES
        for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts, labels = [i for i, _ in places], sorted({label for _, label in places})
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels)


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    pieces = "under the mit license apache version 2 cc by nc The MIT - , \n é".split(" ")
    rows = [(100 + i, t, None, "a") for i, t in enumerate(ODD)]
    rows += [(200 + i, " ".join(rng.choices(pieces, k=rng.randint(1, 60))), None, "a") for i in range(600)]
    docs = odd_documents(spark, rows)
    got = licenses.scan_licenses(docs).collect()
    want = Counter((r.doc_id, *_slow(r.text)) for r in docs.collect())
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == want
    for r in got:
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_notices_are_found_with_words_changed(spark):
    """Notices with a few words put in, left out or replaced; the surrounding text is made up."""
    rng = random.Random(5)
    rows, want = [], {}
    for i in range(200):
        label, notice = rng.choice([n for n in licenses.NOTICES if len(n[1].split()) >= 20])
        words = notice.split()
        at = rng.randrange(3, len(words) - 3)
        words[at : at + rng.randint(0, 1)] = rng.choice([[], ["other"], ["two", "others"]])
        whole = i % 4 > 0
        text = " ".join(words if whole else words[: len(words) // 2])
        rows.append((i, f"{prose(rng, 300)} {text} {prose(rng, 300)}", None, "a"))
        want[i] = label if whole else ""
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()}
    assert {i: labels for i, (labels, _) in got.items()} == want
    assert all((score >= licenses.COVERED) == bool(labels) for labels, score in got.values())


def test_runs_of_words_meet_notices_word_by_word(spark):
    """No text is built for a run, and no lambda function is called for each word of a document."""
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    text = plan_text(licenses.scan_licenses(docs))
    assert re.search(r"Left keys \[3\]: \[w0#\d+, w1#\d+, w2#\d+\]", text)
    assert "concat_ws" not in text


def test_texts_shorter_than_a_run(spark):
    texts = [None, "", " - ", "cc", "cc by", "cc by nc", "by nc", "x cc by nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.labels) for r in licenses.scan_licenses(docs).collect()}
    none = (0, None, "")
    assert got == {
        0: (0, *none), 1: (0, *none), 2: (0, *none), 3: (1, *none), 4: (2, *none), 5: (3, 1, 0, "cc-by-nc"), 6: (2, *none),
        7: (4, 1, 1, "cc-by-nc"),
    }

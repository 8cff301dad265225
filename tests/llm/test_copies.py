"""Exact copies, near copies and repeated passages, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from clubhouse.llm import exact_dedup, simhash, suffix_dedup
from clubhouse.llm.documents import numbered
from clubhouse.sources.club import scratch_path
from tests.llm.rows import odd_documents, prose


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def _near_rows(rng, groups=12):
    rows, number = [], 1000
    for _ in range(groups):
        words = prose(rng, 150).split()
        for _ in range(rng.randint(1, 6)):
            for _ in range(rng.choice([0, 0, 1, 1, 3])):
                words[rng.randrange(len(words))] = prose(rng, 1)
            rows.append((number, " ".join(words), None, "a"))
            number += 1
    return rows


def test_exact_copies_match_brute_force(spark):
    docs = odd_documents(spark, [(200 + i, f"{'long shared start ' * 40}{i % 7}", None, "a") for i in range(300)])
    rows, groups = docs.collect(), defaultdict(list)
    for r in rows:
        groups[_lower(r.text)].append(r.doc_id)
    got = exact_dedup.exact_copies(docs).collect()
    known = lambda ids: max((i for i in ids if i is not None), default=None)
    want = Counter((i, known(ids), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.schema == docs.schema
    assert Counter(_lower(r.text) for r in left.collect()) == Counter(groups.keys())
    assert Counter(r.doc_id for r in left.collect()) == Counter(known(ids) for ids in groups.values())
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0 == exact_dedup.drop_exact_copies(docs.limit(0)).count()


def test_crowded_prefixes_are_split_further(spark):
    texts = [(f"{'p' * 70}{i % 1500}",) for i in range(3000)]
    frame = spark.createDataFrame(texts, "text string")
    shares = frame.select(exact_dedup.radix_share(frame, 1).alias("s")).distinct().count()
    assert shares == 1500


def _slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark):
    docs = odd_documents(spark, _near_rows(random.Random(2)))
    rows = [(r.doc_id, _slow_fingerprint(r.text)) for r in docs.collect()]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, (_, a) in enumerate(rows):
        for j in range(i):
            if (a ^ rows[j][1]).bit_count() <= 3:
                root[find(i)] = find(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)].append(doc_id)
    want = Counter((d, f, min(least[find(i)], default=None)) for i, (d, f) in enumerate(rows))
    got = simhash.near_copies(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    left = simhash.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} >= {min(ids) for ids in least.values() if ids}
    assert simhash.near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_all_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = set()
    for _ in range(40):  # dense clusters, some within one block
        centre, span = rng.getrandbits(64), rng.choice([64, 16, 8])
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(span), rng.randint(0, 4))) for _ in range(25)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.close_fingerprints(frame, distance).collect()]
    near = lambda a, b: ((a ^ b) & simhash.ALL).bit_count() <= distance
    assert all(near(a, b) for a, b in links)

    def components(pairs):
        parent = {p: p for p in prints}
        for a, b in pairs:
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            parent[max(a, b)] = min(a, b)
        out = {}
        for p in prints:
            q = p
            while parent[q] != q:
                q = parent[q]
            out[p] = q
        return out

    assert components(links) == components((a, b) for i, a in enumerate(prints) for b in prints[:i] if near(a, b))


def _slow_cut(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        out.append((len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (60, 75, 80, 120, 400)]
    rows = _near_rows(rng, 8)
    for i in range(60):
        cut = rng.choice(shared)
        start = rng.randrange(30)
        cut = cut[start : start + rng.choice([398, 399, 400, 401, 450, 2000])]
        rows.append((3000 + i, prose(rng, rng.randint(0, 60)) + cut + prose(rng, rng.randint(0, 60)), None, "a"))
    rows.append((5000, shared[4] + "!" + shared[4], None, "a"))
    docs = odd_documents(spark, rows)
    local = docs.collect()
    want = Counter((r.doc_id, *cut) for r, cut in zip(local, _slow_cut([(r.text or "").encode() for r in local], 400)))
    got = suffix_dedup.remove_repeats(docs, 400).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0


def _crafted_pair(rng):
    """Two made-up texts that share only a gram, with letters arranged so that their polynomial sums modulo 2**64 agree."""
    letters = [b for b in range(33, 127)]
    value = lambda b: int(suffix_dedup._LETTERS[b])
    a, b = next((a, b) for a in letters for b in letters if a < b and (value(a) - value(b)) % 2048 == 0)
    signs = [i.bit_count() % 2 for i in range(256)]
    side = lambda flip: bytes(b if s ^ flip else a for s in signs)
    while True:
        gram = prose(rng, 60).encode()[: suffix_dedup.GRAM]
        texts = [b"." * 16 + side(f) + gram + side(1 - f) + b"." * 16 for f in (0, 1)]
        which, place, *_ = suffix_dedup.anchors(texts, 400)
        if {(0, 272), (1, 272)} <= set(zip(which.tolist(), place.tolist())):
            return texts


def test_texts_with_equal_sums_keep_what_is_their_own(spark):
    texts = [t.decode("latin-1") for t in _crafted_pair(random.Random(9))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in suffix_dedup.remove_repeats(docs).collect()] == [0, 0]


@pytest.mark.parametrize("whole", [True, False])
def test_row_numbers_do_not_follow_the_parts_of_a_scan(spark, whole):
    path = scratch_path(spark, "test-docs")
    spark.range(5000).selectExpr("id AS doc_id", "concat('text ', id) AS text").repartition(7).write.parquet(path)
    docs = spark.read.parquet(path)
    rows, n = numbered(docs if whole else docs.where("doc_id % 3 > 0"))
    setting, seen = "spark.sql.files.minPartitionNum", []
    try:
        for parts in (1, 40):
            spark.conf.set(setting, str(parts))
            seen.append({r.doc_id: r.row for r in rows.select("*").collect()})
    finally:
        spark.conf.unset(setting)
    assert seen[0] == seen[1] and sorted(seen[0].values()) == list(range(n)) and n == docs.count() - (0 if whole else 1667)


def test_deep_shallow_sort_orders_strings():
    rng = random.Random(3)
    stems = ["".join(rng.choices("ab", k=60)).encode() for _ in range(4)]
    strings = [rng.choice(stems)[: rng.randint(0, 60)] + bytes(rng.choices(b"ab\0", k=rng.randint(0, 12))) for _ in range(900)]
    order, shared = suffix_dedup.deep_shallow_sort(strings)
    assert [strings[i] for i in order] == sorted(strings)
    for i in range(1, len(order)):
        a, b = strings[order[i - 1]], strings[order[i]]
        n = shared[i]
        assert a[:n] == b[:n] and (n == min(len(a), len(b)) or a[n] != b[n])

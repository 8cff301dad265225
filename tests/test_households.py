"""Households match a brute-force union-find over the same links."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from clubhouse import jobs
from clubhouse.operators.components import connected_components
from clubhouse.operators.households import household_labels
from tests.conftest import ODD, TINY


def brute_force_households(folder: str) -> set[tuple[str, str, int]]:
    members = {m.strip().upper() for m in pq.read_table(f"{folder}/members.parquet")["member_id"].to_pylist()}
    parent = {m: m for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_link = defaultdict(set)
    for r in pq.read_table(f"{folder}/member_phone.parquet").to_pylist():
        mk = (r["member_id"] or "").strip().upper()
        if mk in members and r["phone_number"] is not None:
            by_link["p:" + r["phone_number"].strip()].add(mk)
    for r in pq.read_table(f"{folder}/addresses.parquet").to_pylist():
        mk = (r["member_id"] or "").strip().upper()
        if mk in members and r["mail_address"] is not None and r["zip_code"] is not None:
            key = r["mail_address"].strip().lower() + "|" + r["zip_code"].strip().lower()
            by_link["a:" + key].add(mk)
    for group in by_link.values():
        first, *rest = sorted(group)
        for other in rest:
            union(first, other)
    comps = defaultdict(list)
    for m in members:
        comps[find(m)].append(m)
    out = set()
    for group in comps.values():
        if len(group) >= 2:
            least = min(group)
            out |= {(m, least, len(group)) for m in group}
    return out


@pytest.mark.parametrize("folder", [TINY, ODD])
def test_households_match_union_find(spark, folder):
    got = {tuple(r) for r in jobs.contact_households(spark, folder).collect()}
    assert got == brute_force_households(folder)


def test_long_chain_converges(spark):
    # A made-up chain a0 - a1 - ... - a39 linked pairwise, plus a separate pair.
    edges = [(f"A{i:02d}", f"l{i}") for i in range(39)] + [(f"A{i + 1:02d}", f"l{i}") for i in range(39)]
    edges += [("B1", "x"), ("B2", "x")]
    df = spark.createDataFrame(edges, "mk string, link string")
    labels = {r["mk"]: r["label"] for r in household_labels(df).collect()}
    assert {labels[f"A{i:02d}"] for i in range(40)} == {"A00"}
    assert labels["B1"] == labels["B2"] == "B1"


@pytest.mark.parametrize("shuffled", [False, True])
def test_chains_need_few_rounds(spark, monkeypatch, shuffled):
    order = list(range(1000))
    if shuffled:
        random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5001), (7, 7), (9, 9), (6000, 6000)], "a long, b long")
    rounds = []
    empty = type(links).isEmpty
    monkeypatch.setattr(type(links), "isEmpty", lambda frame: rounds.append(1) or empty(frame))
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in order}, 5000: 5000, 5001: 5000, 6000: 6000}
    assert len(rounds) <= 15


def test_links_are_found_once(spark):
    found = spark.sparkContext.accumulator(0)

    def find(batches):
        for batch in batches:
            found.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(1, 2), (2, 3), (5, 5), (7, 6)], "a long, b long").mapInArrow(find, "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 6, 7: 6}
    assert found.value == 4

"""Finding personal data: fixed patterns, and a conditional random field that finds more like them.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in every text. A linear-chain conditional random field over word shapes
(digits, letters and signs of a word and its neighbours) is trained on a small
table of words tagged by the patterns, and decoded by Viterbi in numpy batches.
It adds spans that are shaped and placed like personal data but break a pattern,
such as a phone number without its plus sign. Pattern matches always stay.

Only words with a digit or an at sign can be personal data, so the chain falls
into runs of such words, and each is decoded on its own without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.documents import SPACES, as_strings

KINDS = ("email", "ip", "card", "phone")
#: Tag 0 is "other"; each kind has a first and a following tag.
TAGS = 1 + 2 * len(KINDS)

MARK = re.compile("[0-9@]")
WORD_END = re.compile(f"[{SPACES}]|$")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]


# ----------------------------------------------------------------- patterns


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+, from each at sign outwards."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of every match, by start; positions in characters, end exclusive."""
    if not MARK.search(text):
        return []
    found = [("email", *s) for s in _emails(text)]
    for m in IP.finditer(text):
        if all(len(n := part.lstrip("0")) < 4 and int(n or 0) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append(("phone", *m.span()))
    return _in_order(found)


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


# --------------------------------------------------------------- word shapes


def shape(word: str) -> str:
    """Letters as a or A and other letters as a, runs shortened; digits as 9, up to 20 of them; signs as they are."""
    out = re.sub("[0-9]", "9", word)
    out = re.sub("[A-Z]+", "A", re.sub("[^\x00-\x7fA-Z]+|[a-z]+", "a", out))
    return re.sub("9{20,}", "9" * 20, out)


def marked_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an at sign, as the words' positions."""
    run: list[tuple[int, int]] = []
    at = 0
    while m := MARK.search(text, at):
        start = m.start()
        while start > at and text[start - 1] not in SPACES:
            start -= 1
        end = WORD_END.search(text, m.end()).start()
        if run and text[run[-1][1] : start].strip(SPACES):
            yield run
            run = []
        run.append((start, end))
        at = end
    if run:
        yield run


def run_features(text: str, run: list[tuple[int, int]]) -> list[tuple[str, ...]]:
    """Features of each word of a run: its shape, its shape with digit runs shortened, and its neighbours'."""
    before = text[max(0, run[0][0] - 40) : run[0][0]].split()[-1:] or [""]
    after = text[run[-1][1] : run[-1][1] + 40].split()[:1] or [""]
    shapes = [shape(w) for w in [*before, *(text[s:e] for s, e in run), *after]]
    short = [re.sub("9+", "9", s) for s in shapes]
    return [
        (f"w={shapes[i]}", f"s={short[i]}", f"<{short[i - 1][:12]}", f">{short[i + 1][:12]}", f"n={shapes[i].count('9')}", "1")
        for i in range(1, len(shapes) - 1)
    ]


def tag_run(run: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """The tag of each word, from the spans that touch it."""
    tags, last = [], None
    for start, end in run:
        hit = next((s for s in spans if s[1] < end and s[2] > start), None)
        tags.append(0 if hit is None else 1 + 2 * KINDS.index(hit[0]) + (hit == last))
        last = hit
    return tags


# ------------------------------------------------------------ random field


@dataclass
class RandomField:
    """Weights of features by tag, and of one tag after another. Features it has not seen weigh nothing."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, run: list[tuple[str, ...]]) -> np.ndarray:
        return np.stack([self.emit[[self.features.get(f, -1) for f in word]].sum(0) for word in run])

    def decode(self, runs: list[np.ndarray]) -> list[list[int]]:
        """The best tags of each run, from its scores; runs of like length go through Viterbi together."""
        out: list[list[int]] = [[]] * len(runs)
        classes = defaultdict(list)
        for i, run in enumerate(runs):
            classes[len(run)].append(i)
        for length, members in classes.items():
            emit = np.stack([runs[i] for i in members])
            best, back = emit[:, 0], []
            for t in range(1, length):
                through = best[:, :, None] + self.move
                back.append(through.argmax(1))
                best = through.max(1) + emit[:, t]
            tags = [best.argmax(1)]
            for step in reversed(back):
                tags.append(step[np.arange(len(members)), tags[-1]])
            for i, path in zip(members, np.stack(tags[::-1], 1).tolist()):
                out[i] = path
        return out


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train_field(runs: list[list[tuple[str, ...]]], tags: list[list[int]], steps: int = 80, longest: int = 24) -> RandomField:
    """Maximise the runs' likelihood, with a small penalty on the weights, by AdaGrad over all runs at once."""
    names = {f: i for i, f in enumerate(sorted({f for run in runs for word in run for f in word}))}
    emit, move = np.zeros((len(names) + 1, TAGS)), np.zeros((TAGS, TAGS))  # the last row is for unseen features
    classes = defaultdict(list)
    for run, own in zip(runs, tags):
        classes[min(len(run), longest)].append(([[names[f] for f in w] for w in run[:longest]], own[:longest]))
    data = [(np.array([r for r, _ in c]), np.array([t for _, t in c])) for c in classes.values()]
    sums = [np.full_like(emit, 1e-8), np.full_like(move, 1e-8)]
    total = max(1, len(runs))
    for _ in range(steps):
        slopes = [-1e-4 * emit * total, -1e-4 * move * total]
        for ids, own in data:
            length = ids.shape[1]
            score = emit[ids].sum(2)
            ahead, behind = [score[:, 0]], [np.zeros((len(ids), TAGS))]
            for t in range(1, length):
                ahead.append(_log_sum(ahead[-1][:, :, None] + move, 1) + score[:, t])
                behind.append(_log_sum(move + (behind[-1] + score[:, length - t])[:, None, :], 2))
            behind.reverse()
            whole = _log_sum(ahead[-1], 1)
            for t in range(length):
                slope = np.eye(TAGS)[own[:, t]] - np.exp(ahead[t] + behind[t] - whole[:, None])
                for f in range(ids.shape[2]):
                    np.add.at(slopes[0], ids[:, t, f], slope)
                if t:
                    joint = ahead[t - 1][:, :, None] + move + (score[:, t] + behind[t])[:, None, :] - whole[:, None, None]
                    slopes[1] -= np.exp(joint).sum(0)
                    np.add.at(slopes[1], (own[:, t - 1], own[:, t]), 1)
        for weights, slope, seen in zip((emit, move), slopes, sums):
            seen += slope**2
            weights += 0.5 * slope / np.sqrt(seen)
    emit[-1] = 0
    return RandomField(names, emit, move)


def tagged_words(texts: list[str]) -> tuple[list[list[tuple[str, ...]]], list[list[int]]]:
    """The labelled table: every run of marked words, with tags from the patterns."""
    runs, tags = [], []
    for text in texts:
        spans = pattern_spans(text)
        for run in marked_runs(text):
            runs.append(run_features(text, run))
            tags.append(tag_run(run, spans))
    return runs, tags


def train(docs: DataFrame, sample: int = 2000) -> RandomField:
    """Train on at most `sample` texts with a digit or an at sign, picked by a hash of their ids."""
    rows = docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]"))
    picked = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    table = rows.join(F.broadcast(picked), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train_field(*tagged_words(as_strings(table.column("text"))))


# --------------------------------------------------------------------- rows


def added_spans(texts: list[str], found: list[list[Span]], field: RandomField) -> list[list[Span]]:
    """What the field tags beyond the patterns' spans, one list a text."""
    places = [(i, run) for i, text in enumerate(texts) for run in marked_runs(text)]
    tags = field.decode([field.scores(run_features(texts[i], run)) for i, run in places])
    out: list[list[Span]] = [[] for _ in texts]
    for (i, run), own in zip(places, tags):
        spans: list[Span] = []
        for (start, end), tag in zip(run, own):
            kind = KINDS[(tag - 1) // 2] if tag else ""
            if tag and tag % 2 == 0 and spans and spans[-1][0] == kind and not texts[i][spans[-1][2] : start].strip(SPACES):
                spans[-1] = (kind, spans[-1][1], end)
            elif tag:
                spans.append((kind, start, end))
        out[i] += [s for s in spans if not any(b[1] < s[2] and b[2] > s[1] for b in found[i])]
    return out


def find_personal_data(docs: DataFrame, field: RandomField) -> DataFrame:
    """Counts and spans of personal data for every row of `docs` (doc_id, text).

    n_email, n_ip, n_card, n_phone and base_sha256 are of the patterns' spans;
    `spans` has the field's too. Null text counts as empty: no spans.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_strings(batch.column("text"))
            found = [pattern_spans(t) for t in texts]
            more = added_spans(texts, found, sent.value)
            counts = [pa.array([sum(s[0] == k for s in own) for own in found], pa.int64()) for k in KINDS]
            digests = [hashlib.sha256(written(own).encode()).hexdigest() for own in found]
            spans = [written(_in_order(own + new)) for own, new in zip(found, more)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )

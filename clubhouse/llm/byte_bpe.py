"""Byte-level BPE encoding and decoding, with a segment tree over byte positions.

A piece starts as single bytes. The tree holds, for every position, the rank of
the pair that starts there; its root is the leftmost pair of least rank. A merge
changes three positions: the merged one, the one it swallows and the live
neighbour before it. Each costs a logarithmic number of updates, so a piece of n
bytes takes O(n log n), however long. Pieces of like length are encoded together
as numpy arrays, one tree a row.

Texts are cut at the spaces that always start a piece; what lies between two of
them is encoded once and remembered within a bound.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubhouse.llm.documents import as_strings, slices

#: How byte-level BPE vocabularies of this family split text into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int64(1) << 62
#: Spans and pieces that a Python worker remembers; the first ones seen hold the frequent ones.
REMEMBERED = 900_000
CELLS = 1 << 15  # of a tree array, so that it stays in a core's cache

#: A space within or at the end of a longer run of white space.
WIDE_GAP = re.compile(r" (?:\s|\Z)")
#: White space on which the tiktoken library may run out of stack.
LONG_GAP = re.compile(r"\s{50000}")


class ByteBpe:
    """Encodes and decodes by the ranks of a .tiktoken file, given as its bytes."""

    def __init__(self, ranks: bytes, pattern: str = PIECES):
        self.ranks = ranks
        self.pattern = pattern

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern)

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}

    @cached_property
    def tokens(self) -> list[bytes]:
        out = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            out[rank] = token
        return out

    @cached_property
    def single(self) -> np.ndarray:
        return np.array([self.ids[bytes([b])] for b in range(256)], np.int64)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted (left id, right id) keys of every pair that makes a token, and the token's rank."""
        ids = self.ids
        found = [
            (ids[token[:i]] << 32 | ids[token[i:]], rank)
            for token, rank in ids.items()
            for i in range(1, len(token))
            if token[:i] in ids and token[i:] in ids
        ]
        return tuple(np.array(sorted(found), np.int64).reshape(-1, 2).T.copy())

    @cached_property
    def split(self):
        return regex.compile(self.pattern)

    @cached_property
    def library(self) -> tiktoken.Encoding:
        """The same encoding by the tiktoken library. It fails on runs of about a million white space characters."""
        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ids, special_tokens={})

    @cached_property
    def known(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def merged(self) -> dict[bytes, bytes]:
        return {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NONE where it makes no token or a side is missing (-1)."""
        keys, ranks = self.pairs
        key = left << 32 | right
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((keys[at] == key) & (left >= 0) & (right >= 0), ranks[at], NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of at most `width` bytes, a power of two, one tree a row."""
        rows, lengths = len(pieces), np.array([len(p) for p in pieces])
        place = np.arange(width)
        symbols = np.full((rows, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        symbols[:, :width][place < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(width + 1) + 1, width), (rows, 1))
        before = np.tile(np.r_[width, np.arange(width)], (rows, 1))
        tree = np.full((rows, 2 * width), NONE, np.int64)
        rank = self._rank(symbols[:, :width], symbols[:, 1:])
        tree[:, width:] = np.where(rank == NONE, NONE, rank * width + place)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            best = tree[live, 1]
            at = best % width
            gone = after[live, at]
            behind, ahead = before[live, at], after[live, gone]
            symbols[live, at] = best // width
            symbols[live, gone] = -1
            after[live, at] = ahead
            before[live, ahead] = at
            before[live, width] = width
            here = symbols[live, at]
            self._update(tree, live, gone, NONE)
            rank = self._rank(here, symbols[live, ahead])
            self._update(tree, live, at, np.where(rank == NONE, NONE, rank * width + at))
            has = behind < width
            rank = self._rank(symbols[live, behind], here)
            self._update(tree, live[has], behind[has], np.where(rank == NONE, NONE, rank * width + behind)[has])
            live = live[tree[live, 1] < NONE]
        left = symbols >= 0
        ids = symbols[left].astype("<u4").tobytes()
        ends = (4 * np.cumsum(left.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value) -> None:
        node = at + tree.shape[1] // 2
        tree[rows, node] = value
        while len(node) and node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Each distinct piece's ids as little-endian unsigned 32-bit integers."""
        if len(self.merged) > REMEMBERED // 2:
            self.merged.clear()
        out, classes = self.merged, {}
        for piece in set(pieces) - out.keys():
            if piece in self.ids:
                out[piece] = self.ids[piece].to_bytes(4, "little")
            else:
                classes.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, members in classes.items():
            step = max(1, CELLS // width)
            for i in range(0, len(members), step):
                part = members[i : i + step]
                out.update(zip(part, self._merge(part, width)))
        return out

    def _encode_spans(self, spans: list[str]) -> list[bytes]:
        # a space and letters are one piece
        cut = [[s.encode()] if s[1:].isalpha() and s[0] == " " else [p.encode() for p in self.split.findall(s)] for s in spans]
        ids = self.encode_pieces([p for pieces in cut for p in pieces])
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        A space before a character other than white space always starts a
        piece, so what lies between such spaces can be encoded on its own.
        Texts with longer runs of white space are split as a whole.
        """
        whole = [i for i, t in enumerate(texts) if WIDE_GAP.search(t)]
        cut = [t.split(" ") for t in texts]
        for i in whole:
            cut[i] = [""]
        new = list(set().union(*(parts[1:] for parts in cut)) - self.known.keys())
        self.known.update(zip(new, self._encode_spans([" " + p for p in new])))
        heads = self._encode_spans([parts[0] for parts in cut])
        out = [head + b"".join(map(self.known.__getitem__, parts[1:])) for head, parts in zip(heads, cut)]
        for i, ids in zip(whole, self._encode_spans([texts[i] for i in whole])):
            out[i] = ids
        if len(self.known) > REMEMBERED:
            for span in new:
                del self.known[span]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_MODELS: dict[bytes, ByteBpe] = {}


def shared_model(spark: SparkSession, path: str):
    """A function that gives a task the model of a rank file, read here once and built once a Python worker."""
    with open(path, "rb") as f:
        ranks = f.read()
    sent, key = spark.sparkContext.broadcast(ranks), hashlib.sha256(ranks).digest()

    def model() -> ByteBpe:
        if key not in _MODELS:
            _MODELS[key] = ByteBpe(sent.value)
        return _MODELS[key]

    return model


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every row of `docs` (doc_id, text) by the rank file at `ranks`.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    decoded, the bytes that the ids stand for. Null text counts as empty: no
    tokens. Special tokens in a text are ordinary text. Repeated rows give
    repeated results.
    """
    model = shared_model(docs.sparkSession, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = model()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = bpe.encode(as_strings(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([bpe.decode(i) for i in ids], pa.binary()),
                    ],
                    names=["doc_id", "n_tokens", "ids", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary"
    )

"""Quality by compression: which of two dictionaries shortens a text more.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad. A text is cut into blocks, so that long texts lean on the
dictionaries as much as short ones, and every block is compressed with both.
The difference of the compressed sizes, over their sum, is the measure; a
logistic curve fitted on other labelled texts turns it, with the compression
ratio beside it, into a score between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.llm.documents import as_bytes

BLOCK = 1024
LEVEL = 3


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    weights: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0, 0.0])

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return {"good": self.good, "bad": self.bad, "weights": self.weights, "_compressors": None}

    def features(self, text: bytes) -> list[float]:
        """1, the difference of compressed sizes over their sum, the compression ratio, and their product."""
        if self._compressors is None:
            self._compressors = []
            for content in (self.good, self.bad):
                d = zstandard.ZstdCompressionDict(content)
                d.precompute_compress(level=LEVEL)
                self._compressors.append(
                    zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False)
                )
        blocks = [text[i : i + BLOCK] for i in range(0, len(text), BLOCK)] or [b""]
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
        ratio = (good + bad) / 2 / (len(text) + 8)
        difference = 10 * (bad - good) / (bad + good)
        return [1.0, difference, ratio, difference * ratio]

    def score(self, text: bytes) -> float:
        z = float(np.dot(self.features(text), self.weights))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> list[float]:
    """Newton's method with a small ridge; both classes weigh the same."""
    each = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (each * (p - y)) + 1e-5 * w
        hessian = (x * (each * p * (1 - p))[:, None]).T @ x + 1e-5 * np.eye(len(w))
        w -= np.linalg.solve(hessian, gradient)
    return w.tolist()


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of the texts' blocks; their plain bytes where there are too few to train one."""
    blocks = [t[i : i + BLOCK] for t in texts for i in range(0, len(t), BLOCK)]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:] or b"\n"


def fit_model(good: list[bytes], bad: list[bytes], size: int = 64_000) -> CompressionModel:
    """Every other text of a class builds its dictionary, the rest calibrate the score."""
    model = CompressionModel(_dictionary(good[::2], size), _dictionary(bad[::2], size))
    rest = [(t, 1.0) for t in good[1::2]] + [(t, 0.0) for t in bad[1::2]]
    if rest:
        x = np.array([model.features(t) for t, _ in rest])
        model.weights = _fit_logistic(x, np.array([y for _, y in rest]))
    return model


def held_out(doc_id: str = "doc_id"):
    """Documents that no model learns from: a third, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> CompressionModel:
    """Learn from at most `sample` labelled documents of each class, picked by a hash of their ids.

    `labels` has doc_id and quality (1 good, 0 bad). Held-out documents are never used.
    """
    picked = []
    for quality in (1, 0):
        rows = labels.where((F.col("quality") == quality) & ~held_out()).select("doc_id", "quality").distinct()
        picked.append(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").where(F.length("text") > 0).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts, quality = as_bytes(rows.column("text")), rows.column("quality").to_pylist()
    return fit_model([t for t, q in zip(texts, quality) if q == 1], [t for t, q in zip(texts, quality) if q == 0])


def score_documents(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs` (doc_id, text). Null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(t) for t in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: CompressionModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores at least `least`, with the same columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            yield batch.filter(pa.array([sent.value.score(t) >= least for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)

"""Whitening of embeddings by an eigendecomposition that is kept up to date row by row.

1. Every task goes through its vectors. Each one changes the covariance by a
   centred rank-one term, and the task updates the eigenvalues and eigenvectors
   for it: equal eigenvalues and unaffected directions are set aside (deflation),
   the others are the roots of the secular equation between their neighbours.
2. The tasks' spectra are merged in a tree. One spectrum joins another as a
   rank-one update a direction, and one for the difference of their means.
3. A Rayleigh-Ritz step removes what rounding left: the exact covariance is
   summed over all vectors in the basis found, and that small matrix is solved.

A spectrum has as many numbers as the square of the dimensions, whatever the
number of vectors. Sums of the vectors are whole numbers, so they are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubhouse.sources.club import scratch_path

SCALE, SHIFT = 1024, 100_000
#: How many spectra one task merges.
MERGED = 16
#: Shares of the largest eigenvalue below which a direction counts as without variance, and eigenvalues as equal.
FLAT, EQUAL = 1e-10, 1e-14
STEPS, CLOSE = 60, 1e-13


# ------------------------------------------------------------------ spectra


def _gather_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, near: float) -> None:
    """Turn the directions of equal eigenvalues so that only the first of each group has a part in z."""
    apart = np.diff(values) > near
    if apart.all():
        return
    edges = np.flatnonzero(apart) + 1
    for group in np.split(np.arange(len(values)), edges):
        size = np.linalg.norm(z[group])
        if len(group) < 2 or size == 0:
            continue
        mirror = z[group] / size
        mirror[0] += 1.0 if mirror[0] >= 0 else -1.0
        mirror /= np.linalg.norm(mirror)
        vectors[:, group] -= np.outer(vectors[:, group] @ mirror, 2 * mirror)
        z[group] -= 2 * mirror * (mirror @ z[group])
        z[group[1:]] = 0.0


def _roots(apart, squares, left, right, low, high) -> np.ndarray:
    """Where 1 + sum(squares / (apart - t)) is 0, between each pole and the next, inside [low, high].

    Each step replaces the terms of all poles on either side of a root by one
    pole with the same value and slope, and solves that exactly. Where the answer
    leaves the bracket, the bracket is halved.
    """
    before = np.triu(np.ones_like(apart))  # poles up to the root's own
    at = (low + high) / 2
    for _ in range(STEPS):
        inverse = 1 / (apart - at)
        terms = squares[:, None] * inverse
        slopes = terms * inverse
        f, slope = 1 + terms.sum(0), slopes.sum(0)
        slope_left = (slopes * before).sum(0)
        to_left, to_right = left - at, right - at
        slope_right = np.maximum(slope - slope_left, 0.0)
        slope_right[-1] = 0.0
        low, high = np.where(f > 0, low, at), np.where(f > 0, at, high)
        part_left, part_right = slope_left * to_left**2, slope_right * to_right**2
        rest = f - slope_left * to_left - slope_right * to_right
        b = rest * (left + right) + part_left + part_right
        c = rest * left * right + part_left * right + part_right * left
        q = (b + np.copysign(np.sqrt(np.maximum(b * b - 4 * rest * c, 0.0)), b)) / 2
        new = np.where((c / q > left) & (c / q < right), c / q, q / rest)
        new[-1] = left[-1] + part_left[-1] / rest[-1]
        end = np.clip(new, low, high)
        kept = (np.abs(new - end) <= CLOSE * np.abs(end)) & (end != 0)  # rounding may put a root just outside
        new = np.where(kept, end, (low + high) / 2)
        moved, at = np.abs(new - at), new
        if (moved <= CLOSE * np.abs(at)).all():
            break
    return at


@np.errstate(divide="ignore", invalid="ignore", over="ignore")
def rank_one_update(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors of the matrix they describe plus x x'."""
    z = vectors.T @ x
    weight = z @ z
    if weight == 0:
        return values, vectors
    largest = values[-1] + weight
    vectors = vectors.copy()
    _gather_equal(values, vectors, z, EQUAL * largest)
    live = np.flatnonzero(z * z > EQUAL * EQUAL * largest)
    if not len(live):
        return values, vectors
    poles, parts = values[live], z[live]
    squares = parts * parts
    n = len(live)
    ends = np.append(poles[1:], poles[-1] + squares.sum())
    gaps = ends - poles
    # each root is held as its distance from the nearer pole, which keeps small distances exact
    middle = 1 + squares @ (1 / (poles[:, None] - (poles + gaps / 2)))
    from_right = middle < 0
    from_right[-1] = False
    origin = np.where(from_right, ends, poles)
    low, high = np.where(from_right, -gaps / 2, 0.0), np.where(from_right, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    apart = poles[:, None] - origin
    at = _roots(apart, squares, poles - origin, ends - origin, low, high)
    away = apart - at  # pole less root
    # the parts for which these roots are exact give orthogonal vectors
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    ratio = away / np.where(np.eye(n, dtype=bool), -1.0, between)
    parts = np.copysign(np.sqrt(np.abs(ratio.prod(1))), parts)
    turned = parts[:, None] / away
    turned /= np.linalg.norm(turned, axis=0)
    out = values.copy()
    out[live] = poles - np.diagonal(away)
    vectors[:, live] = vectors[:, live] @ turned
    order = np.argsort(out, kind="stable")
    return out[order], vectors[:, order]


class Spectrum:
    """Number, mean, and eigendecomposition of the centred sum of squares of some vectors."""

    def __init__(self, dimensions: int):
        self.n, self.mean = 0, np.zeros(dimensions)
        self.values, self.vectors = np.zeros(dimensions), np.eye(dimensions)

    def add(self, x: np.ndarray) -> None:
        off = x - self.mean
        self.values, self.vectors = rank_one_update(self.values, self.vectors, off * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + off / self.n

    def merge(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        for value, vector in zip(values, vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(value) * vector)
        off = mean - self.mean
        share = self.n * n / (self.n + n)
        self.values, self.vectors = rank_one_update(self.values, self.vectors, off * np.sqrt(share))
        self.n += n
        self.mean = self.mean + off * (n / self.n)

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"n": self.n, "mean": self.mean, "values": self.values, "vectors": self.vectors.ravel()}], SPECTRUM
        )


SPECTRUM = pa.schema([("n", pa.int64())] + [(c, pa.list_(pa.float64())) for c in ("mean", "values", "vectors")])
SPECTRUM_SQL = "n long, mean array<double>, values array<double>, vectors array<double>"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def principal_directions(x: DataFrame) -> tuple[int, np.ndarray] | None:
    """An orthonormal basis close to the eigenvectors of the covariance of x.x, by falling variance, and their number."""

    def spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                for row in _matrix(batch.column("x")).astype(float):
                    held = held or Spectrum(len(row))
                    held.add(row)
        if held:
            yield held.row()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for r in batch.to_pylist():
                mean, values = np.array(r["mean"]), np.array(r["values"])
                held = held or Spectrum(len(mean))
                held.merge(r["n"], mean, values, np.array(r["vectors"]).reshape(len(mean), -1))
        if held:
            yield held.row()

    spectra = x.select("x").mapInArrow(spectrum, SPECTRUM_SQL)
    tasks = int(x.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        spectra = spectra.repartition(tasks).mapInArrow(merge, SPECTRUM_SQL)
    last = spectra.first()
    if last is None:
        return None
    basis, _ = np.linalg.qr(np.array(last.vectors).reshape(len(last.mean), -1)[:, ::-1])
    return last.n, basis


# ------------------------------------------------------------------ whitening


def _sums(x: DataFrame, mean: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The covariance of all vectors when centred and projected; every task sends one small matrix."""
    n_out = project.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((n_out, n_out)), 0
        for batch in batches:
            if batch.num_rows:
                y = (_matrix(batch.column("x")) - mean) @ project
                total, n = total + y.T @ y, n + len(y)
        if n:
            at = np.arange(n_out * n_out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array(total.ravel()), pa.array(np.full(len(at), n))], names=["at", "total", "n"]
            )

    cells = x.select("x").mapInArrow(products, "at long, total double, n long")
    rows = cells.groupBy("at").agg((F.sum("total") / F.sum("n")).alias("mean")).collect()  # one row a cell
    out = np.zeros(n_out * n_out)
    for r in rows:
        out[r.at] = r.mean
    return out.reshape(n_out, n_out)


def whole_vectors(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    """(vec_id, x): the usable vectors as whole numbers, floor(1024 c) + 100000.

    Left out are null vectors, those with a null or non-finite entry, and those
    with another number of dimensions than `dimensions`, if given.
    """
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", entry)
    if dimensions is not None:
        usable &= F.size("embedding") == dimensions
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The whitened coordinates of every usable row of `vectors` (vec_id, embedding), one row a component.

    n: vectors in the fit; deviation: sum over dimensions of (n x - sum)^2, exact;
    whitened: the centred vector on the component, over the square root of its
    eigenvalue; explained: the component's share of the variance; identity_error:
    how far the covariance of all whitened vectors is from the identity.

    All usable vectors are fitted and returned; see `whole_vectors` for the
    others. The dimensions are the commonest number of entries. A component
    without variance (repeated rows only, or fewer rows than components) has null
    for whitened and does not count in identity_error. An empty table, or one
    without a usable vector, gives an empty result. Other columns are not read.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "whitening")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    widths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    common = widths.orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema)
    whole_vectors(vectors, common["size"]).write.parquet(path)
    x = spark.read.schema("vec_id long, x array<long>").parquet(path)
    found = principal_directions(x)
    if found is None:
        return spark.createDataFrame([], schema)
    n, basis = found
    sums = x.agg(*[F.sum(F.get("x", F.lit(i))) for i in range(common["size"])]).first()
    total = np.array(sums, object)
    mean = np.array([s / n for s in sums])
    inner = _sums(x, mean, basis)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    order = np.argsort(values)[::-1][:components]
    trace = np.trace(inner)
    values, directions = values[order], basis @ turn[:, order]
    varied = values > FLAT * max(trace, 1e-300)
    scaled = directions / np.sqrt(np.where(varied, values, 1.0))
    left = _sums(x, mean, scaled[:, varied]) if varied.any() else np.zeros((0, 0))
    error = float(np.abs(left - np.eye(len(left))).max(initial=0.0))
    explained = np.where(varied, values, 0.0) / (trace or 1.0)
    count = len(order)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, len(mean)), np.int64)
            off = own.astype(object) * n - total
            deviation = [Decimal(int(d)) for d in (off * off).sum(axis=1)]
            y = (own - mean) @ scaled
            each = lambda values: np.repeat(values, count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each(np.arange(len(own))))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(own))),
                    pa.array(np.full(len(own) * count, n)),
                    pa.array([d for d in deviation for _ in range(count)], pa.decimal128(38, 0)),
                    pa.array(y.ravel(), mask=~np.tile(varied, len(own))),
                    pa.array(np.tile(explained, len(own))),
                    pa.array(np.full(len(own) * count, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return x.mapInArrow(project, schema)

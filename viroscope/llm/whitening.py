"""Whitening of embedding vectors by an eigendecomposition that grows with the data.

Each partition adds its vectors one by one: a vector, centred on the mean so far, changes the matrix
of squared deviations by a rank-one term, and the eigenvalues and eigenvectors follow from the roots of a secular
equation.  Directions that a term leaves alone are set aside first (deflation).  Spectra of partitions are
combined by more rank-one terms, one per eigenvector and one for the distance of the means.  In the end
the covariance is measured once more within the basis found, over all partitions, which makes the
components exact (a Rayleigh-Ritz step).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viroscope.llm.storage import read, stored

COMPONENTS = 8
MERGED = 16                 # spectra that one task combines
STEPS = 36                  # bisections of a root; the last step makes up for what is left


def rank_one(values: np.ndarray, vectors: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding ``weight * outer(vector, vector)``, a positive term."""
    z = vectors.T @ vector
    norm = z @ z
    if weight * norm <= 0:
        return values, vectors
    scale = max(values[-1], weight * norm)
    # within equal eigenvalues any basis will do: one of its vectors takes all of z
    edges = np.flatnonzero(np.diff(values) > 1e-13 * scale) + 1
    for begin, end in zip([0, *edges], [*edges, len(values)]):
        if end - begin > 1:
            length = np.linalg.norm(z[begin:end])
            mirror = z[begin:end].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            size = mirror @ mirror
            if size > 0:
                block = vectors[:, begin:end]
                vectors[:, begin:end] = block - np.outer(block @ mirror, 2 / size * mirror)
                z[begin:end] = 0
                z[end - 1] = -np.copysign(length, mirror[-1])
    moved = np.abs(z) > 1e-15 * np.sqrt(norm)
    poles, z = values[moved], z[moved]
    # root i lies between pole i and the next one; it is measured from the nearer of them
    gaps = np.append(np.diff(poles), weight * (z @ z))
    middle = (poles[None] - poles[:, None]) - gaps[:, None] / 2
    left = 1 + weight * (z**2 / middle).sum(axis=1) > 0
    left[-1] = True
    start = np.where(left, np.arange(len(poles)), np.minimum(np.arange(len(poles)) + 1, len(poles) - 1))
    distance = poles[None] - poles[start][:, None]
    low, high = np.where(left, 0, -gaps / 2), np.where(left, gaps / 2, 0)
    high[-1] = gaps[-1]
    with np.errstate(divide="ignore"):
        for _ in range(STEPS):
            root = (low + high) / 2
            below = 1 + weight * (z**2 / (distance - root[:, None])).sum(axis=1) < 0
            low, high = np.where(below, root, low), np.where(below, high, root)
    root = (low + high) / 2
    away = distance - root[:, None]                             # pole j less root i
    # the term for which these roots are exact gives orthogonal eigenvectors
    spread = poles[None] - poles[:, None]
    np.fill_diagonal(spread, 1)
    exact = np.copysign(np.sqrt(np.abs(np.prod(away / spread, axis=0))), z)
    turn = exact[:, None] / away.T
    turn /= np.linalg.norm(turn, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[moved] = poles[start] + root
    vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, exact sums and eigenvectors of the squared deviations of the vectors seen."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        if self.n:
            self.values, self.vectors = rank_one(
                self.values, self.vectors, x - self.sums / self.n, self.n / (self.n + 1))
        self.n += 1
        self.sums = self.sums + x

    def merge(self, other: Spectrum) -> None:
        if self.n and other.n:
            apart = other.sums / other.n - self.sums / self.n
            terms = [(apart, self.n * other.n / (self.n + other.n)), *zip(other.vectors.T, other.values)]
            for vector, weight in terms:
                self.values, self.vectors = rank_one(self.values, self.vectors, vector, max(weight, 0))
        elif other.n:
            self.values, self.vectors = other.values, other.vectors
        self.n, self.sums = self.n + other.n, self.sums + other.sums


SPECTRUM = "part long, n long, sums binary, values binary, vectors binary"


def packed(part: int, s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"part": part, "n": s.n, "sums": s.sums.tobytes(), "values": s.values.tobytes(),
                                        "vectors": np.ascontiguousarray(s.vectors).tobytes()}])


def unpacked(row: dict) -> Spectrum:
    values = np.frombuffer(row["values"])
    return Spectrum(row["n"], np.frombuffer(row["sums"], np.int64), values,
                    np.frombuffer(row["vectors"]).reshape(len(values), -1).copy())


def fit(vectors: DataFrame, size: int) -> Spectrum:
    """Spectrum of all vectors in column ``x``, whole numbers."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, part = Spectrum.empty(size), 0
        for batch in batches:
            part = batch.column(0)[0].as_py() if len(batch) else part
            for x in batch.column(1).flatten().to_numpy().reshape(-1, size):
                spectrum.add(x)
        yield packed(part, spectrum)

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        first, *others = (unpacked(row) for row in table.sort_by("part").to_pylist())
        for other in others:
            first.merge(other)
        return pa.Table.from_batches([packed(key[0].as_py(), first)])

    spectra = stored(vectors.select(F.spark_partition_id().cast("long"), "x").mapInArrow(grow, SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.expr(f"part div {MERGED}")).applyInArrow(combine, SPECTRUM), "spectra")
    return unpacked(spectra.first().asDict())               # one matrix, however many vectors there are


def refined(vectors: DataFrame, spectrum: Spectrum) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors of the covariance, measured over all vectors in the basis found."""
    n, sums, basis, size = spectrum.n, spectrum.sums, spectrum.vectors, len(spectrum.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = (n * batch.column(0).flatten().to_numpy().reshape(-1, size) - sums) / n @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "value"])

    found = vectors.select("x").mapInArrow(project, "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value")).collect()
    matrix = np.zeros(size * size)
    for place, value in found:
        matrix[place] = value / n
    values, turn = np.linalg.eigh(matrix.reshape(size, size))
    return values[::-1], basis @ turn[:, ::-1]


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project vectors on the principal components and scale each to variance 1.

    Entries become whole numbers, floor(1024 * entry) + 100000.  Returns one row per vector and component: ``key``,
    ``component`` (from 1, by falling variance), ``n`` (vectors), ``deviation`` (exact sum of (n * x - sum of x) ** 2; it must
    fit 64 bits), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the results is from the identity, at most).

    Vectors that are null, empty, hold null or non-finite entries or have another length than most are left out.
    Components without variance are left out too, so equal vectors alone give no rows, as an empty table does.
    Repeated rows and keys count each time; other columns of ``rows`` play no part.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 1024) + 100000)
    usable = rows.filter(finite & (F.size(vector) > 0)).select(F.col(key).alias("key"), whole.alias("x"))
    lengths = usable.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 1
    vectors = usable.filter(F.size("x") == size)
    spectrum = fit(vectors, size)
    n, sums = spectrum.n, spectrum.sums
    values, basis = refined(vectors, spectrum) if n else (np.zeros(1), np.eye(1))
    k = int(min(components, (values > max(values[0], 0) * 1e-12).sum()))
    turn, explained = basis[:, :k] / np.sqrt(values[:k]), (values[:k] / values.sum()).tolist() if k else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * batch.column(1).flatten().to_numpy().reshape(-1, size) - sums
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((away**2).sum(axis=1)),
                 pa.FixedSizeListArray.from_arrays(pa.array((away / n @ turn).ravel()), k).cast(pa.list_(pa.float64()))],
                schema=pa.schema([batch.schema.field(0), ("deviation", pa.int64()), ("w", pa.list_(pa.float64()))]))

    shape = vectors.select("key", F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("w"))
    if not k:
        done, error = shape.limit(0), 0.0
        explained = [0.0]
    else:
        done = stored(vectors.mapInArrow(project, shape.schema), "whitened")
        means = done.agg(*[F.avg(F.col("w")[i]) for i in range(k)]).first()
        centred = [F.col("w")[i] - means[i] for i in range(k)]
        pairs = [(i, j) for i in range(k) for j in range(i + 1)]
        covariance = done.agg(*[F.avg(centred[i] * centred[j]) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for (i, j), c in zip(pairs, covariance))
    return done.select("key", "deviation", F.posexplode("w").alias("place", "whitened")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", F.array(*map(F.lit, explained))[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Leading whitened components of all usable ``embeddings``."""
    return whiten(read(spark, folder, "embeddings"))

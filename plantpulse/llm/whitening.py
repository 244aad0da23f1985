"""Whitened embeddings: projections on the leading principal components, scaled to unit variance.

Vectors are taken as whole numbers, ``floor(1024 * entry) + 100000``, so that their
sums are exact and centring loses nothing. The driver only gets sums over all rows:
one per dimension, and the covariance matrix.

Eigenvalues are found by slicing the spectrum. ``V - s I`` is factored as ``L D L'``,
and by Sylvester's law of inertia D has as many positive eigenvalues as V has above
``s``. Bisection with such counts leaves each leading eigenvalue alone in an interval.
Rayleigh quotient iteration then finds it with its vector, and two more counts, just
below and just above it, prove that it has the number it is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.tables import documents, staged

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Entries from here on are no embedding values and count as non-finite.
LIMIT = 2.0**31
#: Relative accuracy of eigenvalues, and the least share of the largest one that counts as variance.
PRECISION = 1e-11


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while rest.any():
        size = np.abs(rest)
        diagonal, (p, q) = int(np.argmax(np.diag(size))), np.unravel_index(np.argmax(size), size.shape)
        # A small diagonal would spoil the factors; then two rows, with one eigenvalue of each sign, are taken at once.
        taken = [diagonal] if size[diagonal, diagonal] >= 0.64 * size[p, q] else [p, q]
        above += len(taken) == 2 or rest[diagonal, diagonal] > 0
        left = np.delete(np.arange(len(rest)), taken)
        column = rest[np.ix_(left, taken)]
        rest = rest[np.ix_(left, left)] - column @ np.linalg.solve(rest[np.ix_(taken, taken)], column.T)
        rest = (rest + rest.T) / 2
    return int(above)


def _rayleigh(matrix: np.ndarray, start: float, found: np.ndarray, tolerance: float, seed: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, at right angles to the rows of ``found``."""
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    value = start
    for _ in range(30):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            value += tolerance / 8
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= tolerance / 8:
            break
    return value, vector


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit
    vectors as rows. There are fewer than ``count`` if the matrix has less rank."""
    values, vectors = [], np.zeros((0, len(matrix)))
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    tolerance = PRECISION * top
    counts = {-tolerance: len(matrix), top + tolerance: 0}
    while top > 0 and len(values) < min(count, len(matrix)):
        number = len(values) + 1
        low = max(s for s, above in counts.items() if above >= number)
        high = min(s for s, above in counts.items() if above < number)
        if high <= max(2 * tolerance, 0.0):
            break
        if high - low > tolerance and (counts[low], counts[high]) != (number, number - 1):
            counts[(low + high) / 2] = eigenvalues_above(matrix, (low + high) / 2)
            continue
        value, vector = _rayleigh(matrix, (low + high) / 2, vectors, tolerance, number)
        # The iteration may have gone to another eigenvalue; then the interval is halved once more.
        certain = eigenvalues_above(matrix, value - tolerance) >= number > eigenvalues_above(matrix, value + tolerance)
        if certain or high - low <= tolerance:
            if value <= 2 * tolerance:
                break
            values.append(value)
            vectors = np.vstack([vectors, vector])
        else:
            counts[(low + high) / 2] = eigenvalues_above(matrix, (low + high) / 2)
    return np.array(values), vectors


def _whole(vectors: pa.Array, size: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and vector length: number of vectors and sum in each dimension."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(lengths):
            x = _whole(vectors.filter(pa.array(lengths == size)), size)
            yield pa.record_batch({"size": pa.array([size], pa.int32()), "n": pa.array([len(x)], pa.int64()),
                                   "sums": pa.array([x.sum(axis=0)], pa.list_(pa.int64()))})


def _products(batches: Iterator[pa.RecordBatch], middle: np.ndarray, over: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The task's share of the sums of products of centred entries, one row per dimension."""
    total = np.zeros((len(middle), len(middle)))
    for batch in batches:
        centred = _whole(batch.column("vector"), len(middle)) - middle - over
        total += centred.T @ centred
    yield pa.record_batch({"dimension": pa.array(range(len(total)), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the rows of each dimension."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        rows = batch.column("products").flatten().to_numpy().reshape(batch.num_rows, -1)
        for dimension, row in zip(batch.column("dimension").to_pylist(), rows, strict=True):
            totals[dimension] = totals.get(dimension, 0.0) + row
    if totals:
        yield pa.record_batch({"dimension": pa.array(list(totals), pa.int32()), "products": pa.array(list(totals.values()), pa.list_(pa.float64()))})


def _whitened(batches: Iterator[pa.RecordBatch], n: int, sums: list[int], middle: np.ndarray, over: np.ndarray,
              scaled: np.ndarray) -> Iterator[pa.RecordBatch]:
    excess = [s - n * int(m) for s, m in zip(sums, middle, strict=True)]
    squares = sum(e * e for e in excess)
    for batch in batches:
        off = _whole(batch.column("vector"), len(middle)) - middle
        # (n x - S)^2 summed, with n x - S = n * off - excess; both sums stay exact, as Python numbers where 64 bits could be too few.
        wide = off.astype(object) if len(off) and int(np.abs(off).max()) * max(n, int(np.abs(off).max())) * len(middle) >= 2**62 else off
        own, mixed = (wide * wide).sum(axis=1), (wide * np.array(excess, dtype=wide.dtype)).sum(axis=1)
        yield pa.record_batch({
            "vec_id": batch.column("vec_id"),
            "deviation": pa.array([str(n * n * int(a) - 2 * n * int(b) + squares) for a, b in zip(own, mixed, strict=True)], pa.string()),
            "whitened": pa.array(list((off - over) @ scaled.T), pa.list_(pa.float64())),
        })


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``n`` (vectors in all), ``deviation`` (squared distance from the
    mean, times ``n`` squared, exact) and ``whitened`` (one number per component) for
    every vector, and the share of the variance that each component explains.

    Only ``vec_id`` and ``embedding`` are read. Rows are left out if their vector is
    null, holds null or non-finite entries, or isn't as long as most are. Repeated rows
    all count. Directions without variance are no components, so equal vectors have none."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False)))
    vectors = embeddings.filter(usable & (F.size("embedding") > 0)).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    parts = staged(vectors.select("vector").mapInArrow(_sums, "size int, n long, sums array<long>"), "sums")
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    usual = parts.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return embeddings.sparkSession.createDataFrame(
            [], f"vec_id {kind}, n long, deviation decimal(38,0), whitened array<double>"), np.zeros(0)
    n = usual["n"]
    totals = parts.filter(F.col("size") == usual["size"]).select(F.posexplode("sums")).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).orderBy("pos").collect()
    sums = [int(r["total"]) for r in totals]
    middle = np.array([s // n for s in sums])
    over = np.array([s % n / n for s in sums])

    vectors = vectors.filter(F.size("vector") == usual["size"])
    products = vectors.select("vector").mapInArrow(partial(_products, middle=middle, over=over), "dimension int, products array<double>")
    rows = products.repartition("dimension").mapInArrow(_added, products.schema).orderBy("dimension").collect()
    covariance = np.array([r["products"] for r in rows]) / n
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    scaled = axes / np.sqrt(values)[:, None]
    whitened = vectors.mapInArrow(partial(_whitened, n=n, sums=sums, middle=middle, over=over, scaled=scaled),
                                  f"vec_id {kind}, deviation string, whitened array<double>")
    return whitened.select("vec_id", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
                           "whitened"), values / max(np.trace(covariance), 1e-300)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest difference."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True)), default=0.0)


def whitened_embeddings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per vector and component. ``deviation`` is null where it takes more than 64 bits."""
    frame, explained = whiten(documents(spark, sf_dir, "embeddings"))
    frame = staged(frame, "whitened")
    error = identity_error(frame, len(explained)) if len(explained) else 0.0
    shares = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    return frame.select("vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"))

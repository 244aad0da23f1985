"""Near-duplicate embeddings by random-hyperplane sign hashing.

The signs of a vector's products with random planes form its key in each of
several tables. Vectors that share a key in any table are compared, first by short
forms with a byte per component. Their rounding errors are known, so only vectors that
surely have no link in a bucket are left out there; the others are compared exactly.
Bits per key grow with the logarithm of the number of vectors, so buckets stay
small, and the number of tables follows from the bits and the wanted recall.
Equal vectors are compared once. A bucket above ``BLOCK`` vectors is cut into
blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.tables import connected_components, documents, staged

COSINE = 0.9
BUCKET, BLOCK = 128, 2000
#: Share of the pairs at exactly the least cosine that some table must bring together.
RECALL = 0.9995


def tables_for(vectors: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a key and number of tables for so many vectors."""
    bits = min(30, max(4, round(math.log2(max(vectors, 1) / BUCKET))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - together))


def _matrix(column: pa.Array) -> list[np.ndarray | None]:
    """The usable vectors, scaled to length 1; None for null, zero or
    non-finite ones and those with null components."""
    found = []
    for v in column:
        x = np.array(v.as_py(), dtype=np.float64) if v.is_valid and len(v) else np.zeros(1)
        scale = np.abs(x).max()
        usable = np.isfinite(scale) and scale > 0
        found.append((x / scale) / np.linalg.norm(x / scale) if usable else None)
    return found


def _short(x: np.ndarray) -> bytes:
    """A vector in whole steps from -127 to 127, behind the step's size and the length of the rounding error."""
    step = np.float32(np.abs(x).max() / 127)
    steps = np.rint(x / step).clip(-127, 127).astype(np.int8)
    error = np.linalg.norm(x - steps * np.float64(step))
    return np.array([step, error], dtype=np.float32).tobytes() + steps.tobytes()


def _keys(bits: int, tables: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = _matrix(batch.column("embedding"))
            out = []
            for x in vectors:
                if x is None:
                    out.append((None, None, None, None))
                    continue
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(len(x)).standard_normal((tables * bits, len(x)))
                signs = (planes[len(x)] @ x > 0).reshape(tables, bits)
                out.append((hashlib.blake2b(x.tobytes(), digest_size=16).digest(), x, signs @ (1 << np.arange(bits)), _short(x)))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"),
                "digest": pa.array([o[0] for o in out], pa.binary()),
                "unit": pa.array([o[1] for o in out], pa.list_(pa.float64())),
                "keys": pa.array([o[2] for o in out], pa.list_(pa.int32())),
                "short": pa.array([o[3] for o in out], pa.binary()),
            })
    return keyed


def _may_link(cosine: float):
    def near(group: pa.Table) -> pa.Table:
        """The vectors that may have a link in this pair of blocks."""
        group = group.combine_chunks()
        short = np.stack([np.frombuffer(s, dtype=np.uint8) for s in group.column("short").to_pylist()])
        step, error = np.ascontiguousarray(short[:, :8]).view(np.float32).T
        unit = short[:, 8:].view(np.int8) * step[:, None]
        # Also covers what 32-bit sums and the stored error round off.
        error = error * 1.001 + 1e-6 * short.shape[1]
        may = unit @ unit.T + error[:, None] + error + 3 * np.outer(error, error) >= cosine
        np.fill_diagonal(may, False)
        if group.column("low")[0].as_py() != group.column("high")[0].as_py():
            block = group.column("block").to_numpy()
            may &= block[:, None] != block
        return group.drop_columns(["short"]).take(pa.array(np.flatnonzero(may.any(axis=1))))
    return near


def _compare(cosine: float):
    def compared(group: pa.Table) -> pa.Table:
        """Each vector's links that no earlier table has found, and the first
        vector that it reaches by them."""
        group = group.combine_chunks()
        unit = np.stack(group.column("unit").to_numpy())
        keys = np.stack(group.column("keys").to_numpy())
        block, copies = group.column("block").to_numpy(), group.column("copies").to_numpy()
        table = group.column("table")[0].as_py()
        i, j = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
        if group.column("low")[0].as_py() != group.column("high")[0].as_py():
            across = block[i] != block[j]
            i, j = i[across], j[across]
        new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(unit)) + np.bincount(j, copies[i], len(unit))
        first = np.arange(len(unit))
        while True:
            lower = first.copy()
            np.minimum.at(lower, i, first[j])
            np.minimum.at(lower, j, first[i])
            lower = lower[lower]
            if (lower == first).all():
                break
            first = lower
        node, linked = group.column("node"), np.flatnonzero(links)
        return pa.table({"node": node.take(linked), "links": pa.array(links[linked].astype(np.int64)),
                         "first": node.take(first[linked])})
    return compared


def embedding_links(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with at least this cosine),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept`` (it is
    the vector's own) for every row.

    Only ``vec_id`` and ``embedding`` are read. Null, empty, zero and non-finite
    vectors, those with null components, and vectors of different lengths link
    with nothing. Repeated rows count as vectors of their own."""
    bits, tables = tables_for(vectors.count(), cosine)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    keyed = staged(vectors.select("vec_id", "embedding").mapInArrow(
        _keys(bits, tables), f"vec_id {kind}, digest binary, unit array<double>, keys array<int>, short binary"), "keys")
    # The smallest id comes first in a node, null ids last, so that the root of a component holds its id.
    distinct = staged(keyed.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit"),
        F.first("keys").alias("keys"), F.first("short").alias("short")).withColumn(
        "node", F.struct(F.col("id").isNull().alias("no_id"), "id", "digest")).drop("id"), "vectors")

    placed = distinct.select("digest", "short", F.size("unit").alias("dims"), F.posexplode("keys").alias("table", "key"))
    bucket = ["dims", "table", "key"]
    shared = placed.groupBy(*bucket).count().filter("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / F.lit(BLOCK)).cast("int"))
    blocked = placed.join(shared, bucket).withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    cell = [*bucket, "low", "high"]
    cells = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "digest", "short", "block", *bucket, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    near = staged(cells.groupBy(*cell).applyInArrow(
        _may_link(cosine), "digest binary, block int, dims int, table int, key int, low int, high int"), "near")
    node = distinct.schema["node"].dataType.simpleString()
    found = staged(
        near.join(distinct.select("digest", "node", "copies", "unit", "keys"), "digest")
        .groupBy(*cell).applyInArrow(_compare(cosine), f"node {node}, links long, first {node}"),
        "links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = distinct.select("digest", "node", "copies").join(counts, "node", "left").join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node")["id"].alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return keyed.select("vec_id", "digest").join(facts, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return embedding_links(documents(spark, sf_dir, "embeddings"))

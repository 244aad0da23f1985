"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

1. A text's shingles are its runs of five words (a shorter text is one shingle);
   a shingle found ``n`` times weighs ``1 + ln n``. Each shingle sends points at
   exponential intervals, faster if it weighs more, to random places of the
   signature, and the earliest point keeps a place. Shingles whose next point
   comes after the last place was filled stop. Two signatures agree in a share
   of places that estimates the probability Jaccard similarity. A text with
   repeated shingles gets a second signature in which all weigh the same, since
   links are judged by distinct shingles.
2. Texts with equal shingle sets are copies and go on as one text.
3. Bands of the signatures form buckets. Each text is compared with the first
   text of its bucket, and linked when they share 0.8 of their distinct
   shingles. Texts of a bucket that are still in different classes are then
   compared with each other, if their sizes and parities allow 0.8. So a class of any size needs few comparisons, and no link is skipped.
   Parities count a set's shingles in ``PARITIES`` slots, modulo 2. Two sets
   differ in at least as many shingles as parities, which rules out most pairs
   for certain.
4. Connected components of the links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import words as W
from plantpulse.llm.tables import connected_components, documents, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
PLACES = BANDS * BAND_ROWS
#: A family of near copies gets about so many hubs, so that few of its texts miss all of them.
HUBS = 4
PARITIES = 1024

_STEP = np.uint64(0x9E3779B97F4A7C15)


def prob_minhash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int, places: int) -> np.ndarray:
    """Signatures of ``owners`` weighted sets, one row of ``places`` elements each."""
    earliest = np.full(owners * places, np.inf)
    winners = np.zeros(owners * places, dtype=np.uint64)
    time, draw = np.zeros(len(elements)), elements
    while len(elements):
        draw = draw + _STEP
        random = W.mix(draw)
        time = time - np.log(((random >> np.uint64(11)) + 0.5) * 2.0**-53) / weights
        place = owner * places + (W.mix(random) % np.uint64(places)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = time == earliest[place]
        winners[place[won]] = elements[won]
        live = time < earliest.reshape(owners, places).max(axis=1)[owner]
        elements, draw, weights, owner, time = elements[live], draw[live], weights[live], owner[live], time[live]
    return winners.reshape(owners, places)


def shingle_counts(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as hashes, the text each belongs to, and how often it
    occurs there; ordered by text and hash."""
    data = W.TextBytes(texts)
    words, offsets = data.words()
    hashes, first = W.windows(words, offsets, size)
    text = np.searchsorted(offsets, first, side="right") - 1
    length = np.diff(offsets)
    short = np.flatnonzero((length > 0) & (length < size))
    whole = [W.windows(words[offsets[i]:offsets[i + 1]], np.array([0, length[i]]), length[i])[0][0] for i in short]
    hashes, text = np.concatenate([hashes, np.array(whole, dtype=np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], text[at], np.diff(np.append(at, len(hashes)))


def _set_digests(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """16 bytes per text that are equal for equal shingle sets."""
    sums = np.zeros((n, 2), dtype=np.uint64)
    np.add.at(sums[:, 0], text, W.mix(hashes + _STEP))
    np.add.at(sums[:, 1], text, W.mix(hashes ^ _STEP))
    return sums


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _band_keys(winners: np.ndarray) -> np.ndarray:
    """One bucket per text and band."""
    rows = winners.reshape(len(winners), BANDS, BAND_ROWS)
    keys = np.zeros((len(winners), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = W.mix(keys * _STEP + rows[:, :, k])
    return keys


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in W.chunks(whole)):
        n = batch.num_rows
        hashes, text, counts = shingle_counts(batch.column("text"))
        weighted = prob_minhash(hashes, 1 + np.log(counts), text, n, PLACES)
        # Without repeated shingles both signatures are the same.
        repeating = np.unique(text[counts > 1])
        of = np.isin(text, repeating)
        even = weighted.copy()
        even[repeating] = prob_minhash(
            hashes[of], np.ones(of.sum()), np.searchsorted(repeating, text[of]), len(repeating), PLACES)
        keys = np.hstack([_band_keys(weighted), _band_keys(even)])
        size = np.bincount(text, minlength=n)
        slots = text * PARITIES + (hashes % np.uint64(PARITIES)).astype(np.int64)
        parities = (np.bincount(slots, minlength=n * PARITIES) & 1).astype(np.uint8).reshape(n, PARITIES)
        sketch = np.packbits(parities, axis=1).view(np.int64)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "digest": _binary(_set_digests(hashes, text, n)),
            "size": pa.array(size, pa.int64()),
            "buckets": pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel().view(np.int64))),
            "sketch": pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1) * sketch.shape[1], pa.int32()), pa.array(sketch.ravel())),
        })


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in W.chunks(whole)):
        n = batch.num_rows
        hashes, text, _ = shingle_counts(batch.column("text"))
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))])
        yield pa.record_batch({
            "digest": _binary(_set_digests(hashes, text, n)),
            "shingles": pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))),
        })


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs that share enough of their distinct shingles."""
    a = sets.select(F.col("digest").alias("a"), F.col("shingles").alias("in_a"))
    b = sets.select(F.col("digest").alias("b"), F.col("shingles").alias("in_b"))
    both = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.join(a, "a").join(b, "b").filter(
        both >= similarity * (F.size("in_a") + F.size("in_b") - both)
    ).select("a", "b")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest ``doc_id`` of the document's class)
    and ``kept`` (it is that document) for every row of ``docs``.

    Only ``doc_id`` and ``text`` are read. Null and wordless texts stand alone.
    Repeated rows are one document: they get the same class and ``kept``. A null
    ``doc_id`` is kept only where its whole class has none."""
    signed = staged(
        docs.select("doc_id", "text").mapInArrow(
            _signatures, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, size long, "
            "buckets array<long>, sketch array<long>"),
        "signatures",
    )
    texts = staged(
        signed.filter("size > 0").groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
            F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch")),
        "texts",
    )
    placed = texts.select("digest", F.explode(F.array_distinct("buckets")).alias("bucket"))
    order = F.xxhash64("digest", F.pmod("bucket", F.lit(HUBS)))
    shared = placed.groupBy("bucket").agg(F.min_by("digest", order).alias("hub"), F.count("*").alias("n")).filter("n > 1")
    members = staged(placed.join(shared, "bucket"), "members")

    involved = members.select("digest").distinct().join(texts, "digest").select("digest", "size", "sketch")
    scanned = docs.select("text").mapInArrow(_shingle_sets, "digest binary, shingles array<int>")
    sets = staged(scanned.join(involved.select("digest"), "digest", "left_semi").dropDuplicates(["digest"]), "shingles")

    stars = members.filter("digest <> hub").select(F.col("hub").alias("a"), F.col("digest").alias("b")).distinct()
    links = staged(_verified(stars, sets, similarity), "links")
    roots = connected_components(links)

    facts = involved.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "size", *[F.col("sketch")[k].alias(f"s{k}") for k in range(PARITIES // 64)],
        F.coalesce("root", "digest").alias("root"))
    split = members.filter("n > 2").select("bucket", "digest").join(facts, "digest")
    open_buckets = split.groupBy("bucket").agg(F.min("root").alias("r0"), F.max("root").alias("r1")).filter("r0 <> r1")
    split = staged(split.join(open_buckets.select("bucket"), "bucket", "left_semi"), "open")
    x, y = split.alias("x"), split.alias("y")
    differing = sum((F.bit_count(F.col(f"x.s{k}").bitwiseXOR(F.col(f"y.s{k}"))) for k in range(PARITIES // 64)), F.lit(0))
    most = (F.col("x.size") + F.col("y.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    rest = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.digest") < F.col("y.digest"))
                  & (F.col("x.root") != F.col("y.root")) & (differing <= most)
                  & (F.col("x.size") >= similarity * F.col("y.size"))
                  & (F.col("y.size") >= similarity * F.col("x.size"))
                  ).select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b")).distinct()
    more = staged(_verified(rest, sets, similarity), "links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    rooted = texts.select("digest", "first_id", "copies").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    grouped = rooted.filter("root IS NOT NULL OR copies > 1").withColumn("root", F.coalesce("root", "digest"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = grouped.join(lowest, "root").select("digest", "class_id", F.lit(True).alias("grouped"))
    return signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id",
        F.when(F.col("grouped"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is kept."""
    return near_duplicate_classes(documents(spark, sf_dir))

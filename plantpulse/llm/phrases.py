"""Collocations: phrases of two to four words that stand together more often than their parts suggest.

Counting every phrase of a large corpus would take far more room than the corpus. A
phrase is frequent only if all phrases inside it are. So a sample proposes phrases, and
a pass over all texts counts exactly those whose two longest parts were proposed. Some
of these weren't proposed themselves: they are the negative border. Where one of them
turns out to be frequent, longer phrases around it may have been missed. Then another
pass counts all that it can be part of, at every length at once. After that nothing
frequent is left uncounted. The sample decides how much is counted, never the result.

Most border phrases are rare, so the first pass sends only their hashes to be counted. The
frequent ones among them are counted again with their words by the second pass.

Proposed phrases are kept as bits of one table of fixed size, which every task gets. Two
phrases may share a bit; then more is counted than needed.

Words are separated by blanks and tabs, and no phrase reaches over one of ``.,;:!?`` or a
line's end. A-Z counts as a-z. Each language is counted by itself; null is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm import words as W
from plantpulse.llm.bits import bit_table, may_hold
from plantpulse.llm.tables import documents, staged

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
SAMPLE = 0.1
#: A longer phrase hides the phrases inside it if it makes up this share of their occurrences, in percent.
HIDING_PERCENT = 80
#: Texts are counted in blocks of so many bytes; a task holds the phrases of one.
BLOCK_BYTES = 500_000
_SPREAD = 64

_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[ord("A"):ord("Z") + 1] += 32
_NORMAL[0x09] = 0x20
_NORMAL[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


class _Phrases:
    """All phrases of a batch of texts, by length and first word."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        raw = W.TextBytes(batch.column("text"))
        data = _NORMAL[raw.data]
        # Only one blank stays between two words, so that a phrase is a slice of the text.
        stays = np.ones(len(data), dtype=bool)
        stays[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
        kept = np.concatenate([[0], np.cumsum(stays)])
        self.data, text_offsets = data[stays], kept[raw.offsets]
        raw.data, raw.offsets = self.data, text_offsets
        self.starts = raw.word_starts()
        self.words, offsets = raw.words()
        self.text = np.repeat(np.arange(len(raw)), np.diff(offsets))
        self.languages = pc.fill_null(batch.column("lang").cast(pa.string()), "und").dictionary_encode()
        names = W.TextBytes(self.languages.dictionary.cast(pa.large_string()))
        seeds = np.array([W.mix(np.array([hash_of], dtype=np.uint64))[0] for hash_of in _name_hashes(names)], dtype=np.uint64)
        self.language_seed = seeds[self.languages.indices.to_numpy()][self.text] if len(self.words) else np.zeros(0, dtype=np.uint64)
        line = np.cumsum(self.data == 0x0A)[self.starts] if len(self.words) else np.zeros(0, dtype=np.int64)
        new = np.ones(len(self.words), dtype=bool)
        new[1:] = (line[1:] != line[:-1]) | (self.text[1:] != self.text[:-1])
        self.pieces = np.append(np.flatnonzero(new), len(self.words))

    def of_length(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases and the index of their first words."""
        hashes, first = W.windows(self.words, self.pieces, size)
        return W.mix(hashes ^ self.language_seed[first]), first

    def written(self, first: np.ndarray, size: int) -> pa.Array:
        blank = np.append((self.data == 0x20) | (self.data == 0x0A), True)
        edge = np.flatnonzero(blank)
        begin = self.starts[first]
        last = self.starts[first + size - 1]
        end = edge[np.searchsorted(edge, last)]
        following = self.starts[np.minimum(first + size, len(self.starts) - 1)]
        end = np.where((following > last) & (following < end), following, end)  # texts may adjoin without a blank
        lengths = end - begin
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        picked = np.repeat(begin - offsets[:-1], lengths) + np.arange(offsets[-1])
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[picked]))


def _name_hashes(names: W.TextBytes) -> list[int]:
    return [int.from_bytes(bytes(names.data[a:b])[:64].ljust(8, b"\0"), "little") * 0x9E3779B97F4A7C15 % 2**64
            for a, b in zip(names.offsets[:-1], names.offsets[1:], strict=True)]


def _sampled(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Hashes of all phrases with their counts."""
    for batch in (part for whole in batches for part in W.chunks(whole, size=BLOCK_BYTES)):
        phrases = _Phrases(batch)
        found, counts = np.unique(np.concatenate([phrases.of_length(size)[0] for size in range(1, longest + 1)]), return_counts=True)
        yield pa.record_batch({"hash": pa.array(found.view(np.int64)), "count": pa.array(counts.astype(np.int64))})


def _counted(batches: Iterator[pa.RecordBatch], longest: int, proposed: np.ndarray, missed: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases whose longest parts are ``proposed``. They have ``phrase`` if
    they are proposed themselves, else ``border``, their hash. A row without either
    holds the number of words.

    With ``missed``, instead the counts of the border phrases among these, and of all
    others that can be frequent if these are."""
    for batch in (part for whole in batches for part in W.chunks(whole, size=BLOCK_BYTES)):
        phrases = _Phrases(batch)
        if missed is None:
            yield _rows(phrases, counts=np.bincount(phrases.languages.indices.to_numpy()[phrases.text], minlength=len(phrases.languages.dictionary)))
        both = lambda parts, first: parts[first] & parts[first + 1]
        known = extended = None
        for size in range(1, longest + 1):
            hashes, first = phrases.of_length(size)
            counted = both(known, first) if size > 1 else np.ones(len(first), dtype=bool)
            known = np.zeros(len(phrases.words) + 1, dtype=bool)
            known[first] = may_hold(proposed, hashes)
            if missed is not None:
                found = may_hold(missed, hashes)
                more = both(extended, first) & ~counted if size > 1 else ~counted
                extended = np.zeros(len(phrases.words) + 1, dtype=bool)
                extended[first] = known[first] | found | more
                counted = more | (found & counted & ~known[first])
            unique, one, counts = np.unique(hashes[counted], return_index=True, return_counts=True)
            example = first[counted][one]
            written = known[example] if missed is None else np.ones(len(one), dtype=bool)
            yield _rows(phrases, example[written], size, counts[written])
            if not written.all():
                yield _rows(phrases, counts=counts[~written], border=unique[~written])


def _rows(phrases: _Phrases, example: np.ndarray | None = None, size: int = 0, counts: np.ndarray = (), border: np.ndarray | None = None) -> pa.RecordBatch:
    nothing = lambda kind: pa.nulls(len(counts), kind)
    if example is not None:
        languages = phrases.languages.take(pa.array(phrases.text[example])).cast(pa.string())
    else:
        languages = phrases.languages.dictionary if border is None else nothing(pa.string())
    return pa.record_batch({
        "lang": languages,
        "phrase": nothing(pa.string()) if example is None else phrases.written(example, size).cast(pa.string()),
        "border": nothing(pa.int64()) if border is None else pa.array(border.view(np.int64)),
        "count": pa.array(np.asarray(counts).astype(np.int64)),
    })


def phrase_counts(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` and ``count`` of every word and phrase of up to ``longest``
    words that occurs ``min_count`` times or more, and ``lang`` and ``n``, the number of
    words of each language.

    Overlapping occurrences all count. Only ``lang`` and ``text`` are read; null texts
    are empty. Repeated rows count each time."""
    texts = docs.select("lang", "text")
    hashes = texts.sample(sample, seed=1).mapInArrow(partial(_sampled, longest=longest), "hash long, count long")
    often = max(2, int(min_count * sample / 2))
    proposed = bit_table(hashes.groupBy("hash").agg(F.sum("count").alias("count")).filter(F.col("count") >= often), "hash")
    count = lambda name, **tables: staged(
        texts.mapInArrow(partial(_counted, longest=longest, **tables), "lang string, phrase string, border long, count long")
        .groupBy("lang", "phrase", "border").agg(F.sum("count").alias("count"))
        .filter((F.col("count") >= min_count) | (F.col("phrase").isNull() & F.col("border").isNull())), name)
    counts = count("phrases", proposed=proposed)
    frequent = counts.filter("phrase IS NOT NULL")
    missed = bit_table(counts.filter("border IS NOT NULL"), "border")
    if missed.any():
        frequent = frequent.unionByName(count("missed-phrases", proposed=proposed, missed=missed))
    return frequent.select("lang", "phrase", "count"), counts.filter("phrase IS NULL AND border IS NULL").select("lang", F.col("count").alias("n"))


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP, sample: float = SAMPLE) -> DataFrame:
    """The ``top`` phrases of each language by score, with their ``rank`` from 1.

    A phrase is cut in two where its parts explain it best: ``l`` and ``r`` are their
    counts, ``a`` is its own, and the score is ``floor(2000000 * a / (l + r))``. ``n`` is
    the number of words of the language. Phrases that mostly occur inside one longer
    phrase are left out. Ties go to the larger ``a``, then to the phrase that sorts first."""
    frequent, totals = phrase_counts(docs, longest, min_count, sample)
    found = frequent.select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words")).withColumn(
        "size", F.size("words")).filter("size > 1")
    cuts = found.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    side = lambda part, name: frequent.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = found.filter("size > 2").select("lang", F.col("a").alias("longer"), "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m")).select(
        "lang", "longer", "words", "m", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("at")).select(
        "lang", _part(F.col("at"), F.col("m")).alias("phrase"), "longer")
    hiding = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    shown = scored.join(hiding, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * HIDING_PERCENT))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = shown.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD)))
    # The best of each share first, so that no task ranks all phrases of a language.
    best = rows.withColumn("place", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best collocations of each language of all documents."""
    return collocations(documents(spark, sf_dir))

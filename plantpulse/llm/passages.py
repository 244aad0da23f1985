"""Passages that repeat within or across documents, found by hashing lines and sentences.

Lines are cut at sentence ends too, because a shared passage may stand inside a
longer line. Of a sentence, or a row of very short ones, that is as long as a passage,
parts of ``PART_WORDS`` words are hashed instead. They begin at words chosen by their
hashes alone, so that equal words give equal parts wherever they stand. A digest ignores
case and the kind and number of blanks. Digests are grouped over the whole corpus; the
occurrence with the smallest ``doc_id`` and position stays, and the others are repeats.

Repeated units that follow one another, here and where they are kept, form a stretch. It
is compared with the kept text word by word beyond both ends, as a shared passage may
begin and end inside a sentence. Stretches that touch or overlap form a passage, which is
removed if it is long enough, so that stock phrases stay.

Texts that are wholly equal aren't searched: all but one are a single passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm import words as W
from plantpulse.llm.bits import bit_table, may_hold
from plantpulse.llm.tables import documents, staged

#: A shorter sentence joins the next one of its line.
UNIT_WORDS = 4
PASSAGE_WORDS = 20
#: Length of the parts of long sentences, and the largest distance between the words at which they begin.
PART_WORDS = 10
#: So many words beyond a stretch are compared; more than any sentence has that isn't cut into parts.
REACH = 32
#: Repeated units that touch must have so many words together to be compared further.
LEAST_WORDS = 8

WORD, BLANKS = r"[^\x20\x09-\x0D]+", " \t\n\x0b\f\r"
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


def _word_places(data: W.TextBytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends in its text, in code points, and its last byte."""
    blank = np.append(~data.is_word_byte(), True)
    blank_or_new = blank.copy()
    blank_or_new[data.offsets] = True
    ends = np.flatnonzero(blank_or_new[1:] & ~blank[:-1]) + 1
    points = np.concatenate([[0], np.cumsum((data.data & 0xC0) != 0x80)])
    before = np.repeat(points[data.offsets[:-1]], np.diff(offsets))
    return points[data.word_starts()] - before, points[ends] - before, data.data[ends - 1]


def _least_words(words: np.ndarray) -> np.ndarray:
    """Which words have the smallest hash of some ``PART_WORDS`` words in a row."""
    least = np.zeros(len(words), dtype=bool)
    if len(words) >= PART_WORDS:
        runs = np.lib.stride_tricks.sliding_window_view(words, PART_WORDS)
        least[np.argmin(runs, axis=1) + np.arange(len(runs))] = True
    return least


def _without_overlaps(first: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which parts still cover all words when a text repeats a few words over and over.

    Parts with one digest then follow one another at equal steps. Of such a row stay the
    first, the last, the first one ``PASSAGE_WORDS`` after its start, and as many between
    them as are needed to touch."""
    if len(first) < 3:
        return np.ones(len(first), dtype=bool)
    step = np.diff(first)
    again = (digest[1:] == digest[:-1]) & (step < PART_WORDS)
    goes_on = again.copy()
    goes_on[1:] &= ~again[:-1] | (step[1:] == step[:-1])
    row = np.flatnonzero(np.append(True, ~goes_on))
    length = np.diff(np.append(row, len(first)))
    at = np.arange(len(first)) - np.repeat(row, length)
    step = np.repeat(np.where(length > 1, np.append(step, PART_WORDS)[row], PART_WORDS), length)
    beyond = -(-PASSAGE_WORDS // step)
    return (np.where(at < beyond, at, at - beyond) % np.maximum(PART_WORDS // step, 1) == 0) | np.append(~goes_on, True)


def _units(batches: Iterator[pa.RecordBatch], repeated: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Lines, sentences and parts of long ones that may be among the ``repeated``, with
    their places in words and code points. Without ``repeated``, only the digests of all
    of them, each with a hash of its text and place."""
    for batch in (part for whole in batches for part in W.chunks(whole)):
        data = W.TextBytes(batch.column("text"))
        words, offsets = data.words(fold_case=True)
        start, end, last_byte = _word_places(data, offsets)
        newlines = np.cumsum(data.data == ord("\n"))[data.word_starts()]
        begins = np.ones(len(words), dtype=bool)
        begins[1:] = newlines[1:] != newlines[:-1]
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        sentences = begins.copy()
        sentences[1:] |= _ENDS_SENTENCE[last_byte[:-1]]
        sentences = np.flatnonzero(sentences)
        lengths = np.diff(np.append(sentences, len(words)))
        begins[sentences[1:][lengths[:-1] >= UNIT_WORDS]] = True
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(words))[:len(first)] - 1
        long = np.repeat(last - first + 1 >= PASSAGE_WORDS, last - first + 1)
        digest, digest2 = W.run_hashes(words, first), W.run_hashes(W.mix(words), first)
        parts, part = W.windows(words, offsets, PART_WORDS)
        parts2, _ = W.windows(W.mix(words), offsets, PART_WORDS)
        taken = np.flatnonzero((long & _least_words(words))[part])
        taken = taken[_without_overlaps(part[taken], parts[taken])]
        join = lambda units, own: np.concatenate([units[~long[first]], own[taken]])
        digest, digest2 = join(digest, parts), join(digest2, parts2)
        whole = join(np.ones(len(first), dtype=bool), np.zeros(len(part), dtype=bool))
        first, last = join(first, part), join(last, part + PART_WORDS - 1)
        text = np.searchsorted(offsets, first, side="right") - 1
        if repeated is None:
            keys = batch.column("text_key").to_numpy().view(np.uint64)[text]
            place = W.mix(keys + (first - offsets[text]).astype(np.uint64))
            yield pa.record_batch({"digest": pa.array(digest.view(np.int64)), "place": pa.array(place.view(np.int64))})
            continue
        found = may_hold(repeated, digest)
        text, first, last = text[found], first[found], last[found]
        columns = {"at": first - offsets[text], "until": last + 1 - offsets[text], "start": start[first], "end": end[last],
                   "digest": digest[found].view(np.int64), "digest2": digest2[found].view(np.int64)}
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(text)),
            "text_key": batch.column("text_key").take(pa.array(text)),
            **{name: pa.array(values.astype(np.int64)) for name, values in columns.items()},
            "whole": pa.array(whole[found]),
        })


def _beyond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each of a text's ``edges``, the hashes of up to ``REACH`` words that lead away
    from it, and where each of them begins (before the edge) or ends (after it)."""
    for batch in (part for whole in batches for part in W.chunks(whole)):
        data = W.TextBytes(batch.column("text"))
        words, offsets = data.words(fold_case=True)
        start, end, _ = _word_places(data, offsets)
        texts, backs, ats, found, places = [], [], [], [], []
        for text, edges in enumerate(batch.column("edges").to_pylist()):
            for edge in edges:
                at = offsets[text] + edge["at"]
                near = np.arange(at - 1, max(at - REACH, offsets[text]) - 1, -1) if edge["back"] else np.arange(at, min(at + REACH, offsets[text + 1]))
                texts.append(text)
                backs.append(edge["back"])
                ats.append(edge["at"])
                found.append(words[near].view(np.int64))
                places.append((start if edge["back"] else end)[near])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(texts, pa.int64())), "text_key": batch.column("text_key").take(pa.array(texts, pa.int64())),
            "back": pa.array(backs, pa.bool_()), "at": pa.array(ats, pa.int64()),
            "words": pa.array(found, pa.list_(pa.int64())), "places": pa.array(places, pa.list_(pa.int64())),
        })


def _on(left: DataFrame, right: DataFrame, *names: str):
    """Equal columns ``names``, where nulls are equal too."""
    condition = F.lit(True)
    for name in names:
        condition &= left[name].eqNullSafe(right[name])
    return condition


def _extended(texts: DataFrame, stretches: DataFrame, kind: str) -> DataFrame:
    """Stretches with the words added that also stand beside the kept text."""
    edge = lambda back, at, kept_at: F.struct(F.lit(back).alias("back"), at.alias("at"), kept_at.alias("kept_at"))
    kept_until = F.col("kept.at") + F.col("until") - F.col("at")
    edges = staged(stretches.select("doc_id", "text_key", "stretch", "kept", "room", F.explode(F.array(
        F.when(F.col("open_before"), edge(True, F.col("at"), F.col("kept.at"))),
        F.when(F.col("open_after"), edge(False, F.col("until"), kept_until)))).alias("edge")).filter("edge IS NOT NULL").select(
        "doc_id", "text_key", "stretch", "room", F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key"), "edge.*"), "edges")
    kept_side = edges.select(F.col("kept_id").alias("doc_id"), F.col("kept_key").alias("text_key"), "back", F.col("kept_at").alias("at"))
    wanted = edges.select("doc_id", "text_key", "back", "at").union(kept_side).distinct().groupBy(
        F.col("doc_id").alias("of"), F.col("text_key").alias("of_key")).agg(F.collect_list(F.struct("back", "at")).alias("edges"))
    rows = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")))
    beyond = staged(rows.select("doc_id", "text_key", "text", "edges").mapInArrow(
        _beyond, f"doc_id {kind}, text_key long, back boolean, at long, words array<long>, places array<long>"), "beyond")
    kept = beyond.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"), "back", F.col("at").alias("kept_at"), F.col("words").alias("kept_words"))
    both = edges.join(beyond, _on(edges, beyond, "doc_id", "text_key", "back", "at")).select(edges["*"], "words", "places")
    both = both.join(kept, _on(both, kept, "kept_id", "kept_key", "back", "kept_at")).select(both["*"], "kept_words")
    alike = F.zip_with("words", "kept_words", lambda a, b: a.eqNullSafe(b))
    more = both.withColumn("differs", F.array_position(alike, False)).select(
        "doc_id", "text_key", "stretch", "back", "places",
        F.least("room", F.when(F.col("differs") > 0, F.col("differs") - 1).otherwise(F.size("words"))).cast("int").alias("more"))
    side = lambda back, name, value: F.max(F.when(F.col("back") == back, value)).alias(name)
    place = F.get("places", F.col("more") - 1)
    added = more.groupBy("doc_id", "text_key", "stretch").agg(
        side(True, "before", F.col("more")), side(True, "new_start", place), side(False, "after", F.col("more")), side(False, "new_end", place))
    return stretches.join(added, _on(stretches, added, "doc_id", "text_key", "stretch"), "left").select(
        stretches["doc_id"], stretches["text_key"], (F.col("at") - F.coalesce("before", F.lit(0))).alias("at"),
        (F.col("until") + F.coalesce("after", F.lit(0))).alias("until"), F.coalesce("new_start", "start").alias("start"),
        F.coalesce("new_end", "end").alias("end"), "kept")


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row per passage to remove: ``doc_id``, ``start`` and ``end`` (code
    points of the original text, end exclusive), ``n_words``, and ``kept_doc_id``
    and ``kept_start`` where its longest stretch stays.

    A shared passage is found if it holds whole lines or sentences of ``LEAST_WORDS`` words
    together, or ``PASSAGE_WORDS`` words of one; one of 50 words always does. Of wholly equal texts, the one with the smallest id is searched; the
    others refer to it, even for what is removed there.

    Only ``doc_id`` and ``text`` are read. Null and empty texts have no passages.
    Repeated rows (same id and text) are one document and don't repeat each other."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    known = texts.select("doc_id", "text_key", F.hash("text").alias("check"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
                         (F.length("text") - F.length(F.ltrim("text", F.lit(BLANKS)))).cast("long").alias("start"),
                         F.length(F.rtrim("text", F.lit(BLANKS))).cast("long").alias("end"))
    same = known.groupBy("text_key", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first <> last")
    copies = staged(known.join(same, ["text_key", "check"]).filter(~F.col("doc_id").eqNullSafe(F.col("first"))).select(
        "doc_id", "text_key", "start", "end", "n_words", F.col("first").alias("kept_doc_id"), F.col("start").alias("kept_start")).distinct(), "copies")

    # Most units are unique. They are ruled out by their digests alone; equal texts don't make a unit repeat.
    digests = texts.mapInArrow(_units, "digest long, place long").groupBy("digest").agg(F.min("place").alias("a"), F.max("place").alias("b"))
    units = staged(texts.mapInArrow(
        partial(_units, repeated=bit_table(digests.filter("a <> b"), "digest")),
        f"doc_id {kind}, text_key long, at long, until long, start long, end long, digest long, digest2 long, whole boolean"), "units")
    searched = units.join(copies, _on(units, copies, "doc_id", "text_key"), "left_anti")

    place = F.struct("doc_id", "text_key", "at", "start")
    # As a table of its own, so that Spark can split a digest that many texts share.
    firsts = staged(searched.groupBy("digest", "digest2").agg(
        F.min(place).alias("kept"), F.max(place).alias("other")).filter("kept <> other").drop("other"), "firsts")
    repeats = searched.join(firsts, ["digest", "digest2"]).filter(~place.eqNullSafe(F.col("kept")))
    inside = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
    # Where a text repeats a few words over and over, as many of them stay as a passage has.
    repeats = repeats.filter(~inside | F.col("whole") | (F.col("at") >= F.col("kept.at") + passage_words))

    in_text = Window.partitionBy("doc_id", "text_key").orderBy("at", "until")
    reached = F.max("until").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    before = lambda c: F.lag(c).over(in_text)
    touches = F.coalesce(F.col("at") <= reached, F.lit(False))
    follows = touches & before("kept.doc_id").eqNullSafe(F.col("kept.doc_id")) & (before("kept.text_key") == F.col("kept.text_key")) & (
        before("kept.at") - before("at") == F.col("kept.at") - F.col("at"))
    last = F.coalesce(F.lead("at").over(in_text) > F.greatest("until", reached), F.lit(True))
    marked = repeats.select("*", (~touches).alias("open_before"), last.alias("open_after"), (~follows).cast("int").alias("new")).select(
        "*", F.sum("new").over(in_text).alias("stretch"), F.sum(F.col("open_before").cast("int")).over(in_text).alias("group"))
    group = Window.partitionBy("doc_id", "text_key", "group")
    marked = marked.withColumn("group_words", F.max("until").over(group) - F.min("at").over(group)).filter(F.col("group_words") >= LEAST_WORDS)
    stretches = staged(marked.groupBy("doc_id", "text_key", "stretch").agg(
        F.min("at").alias("at"), F.max("until").alias("until"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.min_by("kept", "at").alias("kept"), F.bool_or("open_before").alias("open_before"), F.bool_or("open_after").alias("open_after")).withColumn(
        "room", F.when(inside & (F.col("at") < F.col("kept.at") + passage_words), 0).otherwise(REACH)), "stretches")

    joined = _extended(texts, stretches, kind).withColumn("apart", F.coalesce((F.col("at") > reached).cast("int"), F.lit(0))).withColumn(
        "passage", F.sum("apart").over(in_text))
    found = joined.groupBy("doc_id", "text_key", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("until") - F.min("at")).alias("n_words"),
        F.max(F.struct((F.col("until") - F.col("at")).alias("size"), (-F.col("at")).alias("early"), "kept")).alias("most"),
    ).select("doc_id", "start", "end", "n_words", F.col("most.kept.doc_id").alias("kept_doc_id"), F.col("most.kept.start").alias("kept_start"))

    return found.unionByName(copies.drop("text_key")).filter(F.col("n_words") >= passage_words)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``, and ``removed``, their
    original places in order (null: none). ``doc_id`` must be unique and not null."""
    cuts = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
    kept = F.expr("""array_join(transform(
        sequence(0, size(removed)),
        i -> substring(row.text, int(if(i = 0, 0, removed[i - 1].end)) + 1,
                       int(if(i = size(removed), length(row.text), removed[i].start) - if(i = 0, 0, removed[i - 1].end)))), '')""")
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    return rows.join(cuts, "doc_id", "left").select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns], "removed")


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(documents(spark, sf_dir))

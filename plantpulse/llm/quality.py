"""Document quality by weak supervision.

Each rule votes good or bad on a text, or abstains where its measure says
little. Expectation-maximisation over the counts of vote patterns estimates how
often each rule is right about good and about bad texts, without labels. A
text's posterior probability of being good then decides, so that one odd
measure does not reject it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import words as W
from plantpulse.llm.tables import documents, staged

WINDOW_WORDS = 8
#: Limits of texts that are rejected whatever the rules say.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
LEAST_PROBABILITY = 0.5

SYMBOLS = b"#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for on with as by be this are or at an it "
    "der die das und ist von zu den mit im des dem ein eine auf nicht "
    "le la les et de un une du que des est dans pour qui sur par "
    "el los las y en del se por con su"
).split()

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])

#: Each rule's measure, and the column conditions under which it votes bad and good; else it abstains.
RULES: dict[str, tuple[str, str]] = {
    "length": ("n_words < 30", "n_words BETWEEN 50 AND 100000"),
    "repeated_words": ("n_repeat_words > 0.15 * n_words", "n_repeat_words <= 0.02 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.2 * n_lines", "n_dup_lines = 0 AND n_lines > 2"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.01 * n_words"),
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
                    "word_chars BETWEEN 3.5 * n_words AND 9 * n_words"),
    "function_words": ("n_function_words < 0.02 * n_words", "n_function_words >= 0.08 * n_words"),
    "letters": ("letter_bytes < 0.75 * word_bytes", "letter_bytes >= 0.9 * word_bytes"),
}
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "n_lines", "n_function_words", "letter_bytes", "word_bytes"]


def _repeats(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each key, whether an equal one in the same text precedes it, and
    whether one exists at all."""
    order = np.lexsort((keys, text))
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    found = np.zeros((2, len(keys)), dtype=bool)
    found[0, order], found[1, order] = same[:-1], same[:-1] | same[1:]
    return found


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    function_words = W.TextBytes(pa.array(FUNCTION_WORDS)).words(fold_case=True)[0]
    for batch in (part for whole in batches for part in W.chunks(whole)):
        data, n = W.TextBytes(batch.column("text")), batch.num_rows
        inside = data.is_word_byte()
        words, offsets = data.words()
        keys, first = W.windows(words, offsets, WINDOW_WORDS)
        repeated = first[_repeats(keys, np.searchsorted(offsets, first, side="right") - 1)[1]]
        cover = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(repeated + WINDOW_WORDS, minlength=len(words) + 1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:len(words)]) > 0)])
        functional = np.concatenate([[0], np.cumsum(np.isin(data.words(fold_case=True)[0], function_words))])
        lines, line_text = data.lines()
        measures = {
            "n_words": np.diff(offsets),
            "word_chars": data.sums(inside & ((data.data & 0xC0) != 0x80)),
            "n_symbols": data.sums(_IS_SYMBOL[data.data]),
            "n_dup_lines": np.bincount(line_text[_repeats(lines, line_text)[0]], minlength=n),
            "n_repeat_words": np.diff(covered[offsets]),
            "n_lines": np.bincount(line_text, minlength=n),
            "n_function_words": np.diff(functional[offsets]),
            "letter_bytes": data.sums(inside & _IS_LETTER[data.data]),
            "word_bytes": data.sums(inside),
        }
        kept = {c: batch.column(c) for c in batch.schema.names if c != "text"}
        yield pa.record_batch(kept | {k: pa.array(measures[k], pa.int64()) for k in _MEASURES})


def quality_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over the words, lines and windows of every whole text (null: empty)."""
    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(_measured, ", ".join([kinds, *(f"{c} long" for c in _MEASURES)]))


def votes() -> list[Column]:
    """One column per rule: 1 good, -1 bad, 0 abstains."""
    return [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0).alias(f"vote_{name}")
            for name, (bad, good) in RULES.items()]


def estimate_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Share of good texts, and ``rates[c, r, v]``: how often rule ``r`` gives
    vote ``v`` (0 bad, 1 abstains, 2 good) to bad (``c`` = 0) and good (1) texts.

    Starts from the majority of votes. One added text per rate keeps all above
    zero. Where all votes agree, or there are none, the rules stay as likely
    right as wrong by their start."""
    chosen = np.eye(3)[patterns + 1]
    good = np.where(patterns.sum(axis=1) > 0, 0.9, 0.1)
    share, rates = 0.5, np.full((2, patterns.shape[1], 3), 1 / 3)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        rates = np.einsum("cp,prv->crv", weight, chosen) + np.array([[[0.7, 0.2, 0.1]], [[0.1, 0.2, 0.7]]])
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weight[1].sum() + 1) / (counts.sum() + 2)
        odds = np.log(share / (1 - share)) + np.einsum("prv,rv->p", chosen, np.log(rates[1] / rates[0]))
        next_good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(next_good - good).max(initial=0) < 1e-9:
            break
        good = next_good
    return share, rates


def judge_quality(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Measures, votes, ``probability`` (of being good), ``base_failed`` and
    ``kept`` for every row, with the columns ``keep`` (default ``doc_id``).

    ``base_failed``: under 20 words, or over 30% of them in repeated 8-word
    windows; such rows are not kept. Others are kept from a probability of 0.5.
    The driver receives vote patterns and their counts only, at most 3 to the
    number of rules. Null texts count as empty; repeated rows are judged alike."""
    keep = list(keep or ["doc_id"])
    measured = staged(quality_measures(docs, keep), "measures")
    voted = measured.select("*", *votes())
    names = [f"vote_{name}" for name in RULES]
    rows = voted.groupBy(*names).count().collect()
    patterns = np.array([[r[c] for c in names] for r in rows], dtype=np.int64).reshape(-1, len(names))
    share, rates = estimate_rules(patterns, np.array([r["count"] for r in rows], dtype=np.float64))
    odds = F.lit(float(np.log(share / (1 - share))))
    for name, (bad, none, good) in zip(names, np.log(rates[1] / rates[0]).tolist(), strict=True):
        odds = odds + F.when(F.col(name) < 0, bad).when(F.col(name) > 0, good).otherwise(none)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return voted.withColumn("probability", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("probability") >= LEAST_PROBABILITY))


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability", *[f"vote_{name}" for name in RULES])

"""Mined phrases against counts in plain Python. All texts are made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plantpulse.llm import phrases

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, lang string, text string, phrase string, `count` long"


def counted(rows):
    found = defaultdict(Counter)
    for _, lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 5):
                found["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return found


def best(rows, least, top):
    result = []
    for lang, counts in counted(rows).items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if 100 * a >= 80 * counts[p[i:i + m]]}
        scored = []
        for p in often.keys() - hidden:
            score, k = min((2000000 * often[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        total = sum(a for p, a in counts.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def made_up():
    r = np.random.default_rng(3)
    stock = ["the Cat  sat on", "a\tb c. a b c", "é É é", "x x x x x x", "new\x0byork new york", "end", "end. Of, the line"]
    rows = [(i, ["en", "de", None, ""][i % 4], " ".join(r.choice(stock, int(r.integers(0, 12)))), "mine", 1) for i in range(300)]
    return rows + [rows[5]] * 3 + [(None, "en", None, None, None), (1, "en", "", None, None), (1, "en", " . \n", None, None),
                                   (2, "de", "word, " * 50 + "very long text " * 3000, None, None)]


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
def test_phrases_equal_plain_counts_whatever_the_sample(spark, sample):
    rows = made_up()
    frame = spark.createDataFrame(rows, SCHEMA)
    found = phrases.collocations(frame, min_count=6, top=12, sample=sample)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == best(rows, 6, 12)


def test_texts_without_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "en", None, None, None)], SCHEMA)).count() == 0

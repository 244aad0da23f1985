"""Corpus operators over small texts, against plain Python."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from plantpulse.llm import chat, near_duplicates, passages, pieces, quality, secret_spans

SCHEMA = "doc_id long, text string, source string, size long, digest string, row int"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words(seed: int, n: int) -> list[str]:
    """Made-up words."""
    r = np.random.default_rng(seed)
    return ["".join(r.choice(list("abcdefghij"), r.integers(2, 8))) for _ in range(n)]


def table(spark, texts: dict | list):
    pairs = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "s", 7, "x", 1) for i, t in pairs], SCHEMA)


ODD = [(None, None), (None, "one two"), (1, ""), (2, None), (3, "   \n "), (4, "é" * 30_000), (5, "a b c"), (5, "a b c")]


def test_near_duplicates_equal_all_pairs(spark):
    base = {k: words(k, 120) for k in range(6)}
    texts = {}
    for i in range(60):
        w = list(base[i % 6])
        for at in np.random.default_rng(i).integers(0, 120, i % 7):
            w[at] = f"new{i}"
        texts[i] = " ".join(w)
    texts |= {100: texts[0], 101: texts[0].replace(" ", "\n"), 102: "short one", 103: "short one"}
    shingles = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := t.split())}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(shingles[a] & shingles[b])
                if both >= 0.8 * len(shingles[a] | shingles[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == root
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in found)


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    texts = {}
    for k in range(24):
        w = words(100 + k, 354)
        texts[k] = " ".join(w[:304])
        texts[100 + k] = " ".join(w[:304] + w[304:] * 30)
    found = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i % 100 for i in texts}


def test_signatures_estimate_probability_jaccard():
    r = np.random.default_rng(3)
    a, b = r.integers(1, 9, 300).astype(float), r.integers(1, 9, 300).astype(float)
    a[:60], b[-60:] = 0, 0
    exact = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in range(300) if a[i] and b[i])
    ids = r.integers(1, 2**63, 300, dtype=np.uint64)
    both = np.concatenate([ids[a > 0], ids[b > 0]])
    owner = np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()])
    x, y = near_duplicates.prob_minhash(both, np.concatenate([a[a > 0], b[b > 0]]), owner, 2, 20_000)
    assert abs((x == y).mean() - exact) < 0.02


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_rows_and_empty_tables(spark, rows):
    docs = table(spark, rows)
    n = len(rows)
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(classes) == n and {r["class_id"] for r in classes if r["doc_id"] == 5} <= {5}
    assert passages.repeated_passages(docs).count() == 0
    judged = quality.judge_quality(docs).collect()
    assert len(judged) == n and not any(r["kept"] for r in judged)
    report = secret_spans.secret_report(docs).collect()
    assert len(report) == n and all(r["spans"] == "" for r in report)
    assert sorted(map(repr, secret_spans.mask_secrets(docs).collect())) == sorted(map(repr, docs.collect()))
    coded = pieces.encode_texts(docs, MODEL)
    assert all(r["exact"] for r in coded.collect())
    assert sorted(repr(r["text"]) for r in pieces.decode_texts(coded, MODEL).collect()) == sorted(repr(t) for _, t in rows)


def test_quality_measures_equal_plain_python(spark):
    w = words(1, 40)
    texts = {1: " ".join(w), 2: " ".join(w[:10] * 3), 3: "x y\nx y\n\n\n x y\nx  y\nx y", 4: "# $ a|b <é>\x0b* c", 5: " ".join(["a"] * 9)}
    for r in quality.judge_quality(table(spark, texts)).collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])
        windows: dict[tuple, list] = {}
        for i in range(len(found) - 7):
            windows.setdefault(tuple(found[i:i + 8]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [x for x in texts[r["doc_id"]].split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in texts[r["doc_id"]])


def test_rule_rates_are_recovered():
    r = np.random.default_rng(0)
    good = r.random(50_000) < 0.8
    right = np.array([0.9, 0.8, 0.7, 0.85])
    votes = np.where(r.random((50_000, 4)) < right, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[r.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, rates = quality.estimate_rules(patterns, counts.astype(float))
    assert abs(share - 0.8) < 0.05
    assert np.abs(rates[1, :, 2] / (rates[1, :, 2] + rates[1, :, 0]) - right).max() < 0.05


def test_quality_agrees_with_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.01"
    judged = quality.quality_job(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    hits = {q: judged.filter(f"quality = {q} AND kept = {bool(q)}").count() / judged.filter(f"quality = {q}").count() for q in (0, 1)}
    assert min(hits.values()) > 0.9


def test_passages_keep_the_first_occurrence(spark):
    shared = " ".join(words(9, 30)).capitalize() + ". " + " ".join(words(10, 30)) + "."
    own = [" ".join(words(20 + k, 25)) + "." for k in range(3)]
    texts = {3: f"{own[0]}\n{shared}", 5: f"{own[1]} {shared.upper()}\n{own[1]}", 8: f"{shared}\nAs above.\n{own[2]}"}
    found = {(r["doc_id"], r["start"], r["end"]) for r in passages.repeated_passages(table(spark, texts)).collect()}
    at = texts[5].index(shared.upper())
    again = texts[5].rindex(own[1])
    assert found == {(5, at, again + len(own[1])), (8, 0, len(shared))}
    cut = {r["doc_id"]: r["text"] for r in passages.without_passages(
        table(spark, texts), passages.repeated_passages(table(spark, texts))).collect()}
    assert cut == {3: texts[3], 5: own[1] + " ", 8: f"\nAs above.\n{own[2]}"}


def test_passages_may_begin_and_end_inside_sentences(spark):
    shared = " ".join(words(50, 24))
    texts = {k: " ".join(words(60 + k, 9)) + f" {shared} " + " ".join(words(70 + k, 9)) + "." for k in range(2)}
    texts[2] = "x " * 60
    found = {(r["doc_id"], r["start"], r["end"], r["n_words"]) for r in passages.repeated_passages(table(spark, texts)).collect()}
    at = texts[1].index(shared)
    assert found == {(1, at, at + len(shared), 24), (2, 40, 119, 40)}


def test_short_lines_form_passages(spark):
    w = words(80, 60)
    menu = "\n".join(" ".join(w[k:k + 3]) for k in range(0, 60, 3))
    texts = {k: f"own{k}\n{menu}\nlast{k}" for k in range(2)}
    found = [(r["doc_id"], r["start"], r["end"]) for r in passages.repeated_passages(table(spark, texts)).collect()]
    assert found == [(1, 5, 5 + len(menu))]


def test_ids_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    coder = pieces.PieceCoder(pieces.read_pieces(MODEL))
    texts = ["Hello  world\n", " " * 37 + "x ", "日本語 𝔊\x00", "a" * 3000, "https://example.com/?q=1&r=2" * 30, " ".join(words(5, 500))]
    for text in texts:
        assert coder.encode(text).tolist() == library.encode(text)
        assert list(coder.stream(" " + text)) == library.encode(text)
    assert coder.decode(coder.encode("a ▁ b")) == "a ▁ b"


def test_final_ids_leave_before_the_text_ends():
    coder = pieces.PieceCoder(pieces.read_pieces(MODEL))

    class Watched(str):
        furthest = 0

        def __getitem__(self, at):
            Watched.furthest = max(Watched.furthest, at.stop if isinstance(at, slice) else at)
            return str.__getitem__(self, at)

    ids = coder.stream(Watched(" " + "abcdefghij" * 1000))
    next(ids)
    assert Watched.furthest <= 10 * coder.longest


# The credentials below are made up for the test.
def test_secrets_and_their_partners(spark):
    token = "Zk9" + "aB3xY7qL2mN8pR4tV6"
    texts = {
        1: f"é login: bob\nkey {token} at https://db.example.com/x",
        2: f"a {token} alone, see https://db.example.com",
        3: f"login: bob\n\n{token}",
        4: 'PASSWORD = "abcdef" token=abc AKIA' + "A" * 16 + " " + "0f" * 12,
    }
    spans = {r["doc_id"]: r["spans"].split(",") for r in secret_spans.secret_report(table(spark, texts)).collect()}
    place = lambda d, kind, part: f"{kind}:{texts[d].index(part)}:{texts[d].index(part) + len(part)}"
    assert spans[1] == [place(1, "login", "login: bob"), place(1, "mixed", token), place(1, "endpoint", "https://db.example.com")]
    assert spans[2] == spans[3] == [""]
    assert spans[4] == [place(4, "assign", 'PASSWORD = "abcdef'), place(4, "access", "AKIA" + "A" * 16), place(4, "hex", "0f" * 12)]
    masked = {r["doc_id"]: r["text"] for r in secret_spans.mask_secrets(table(spark, texts)).collect()}
    assert masked[1] == "é <secret>\nkey <secret> at <secret>/x" and masked[2] == texts[2]


# The credentials below are made up for the test.
def test_long_partners_reach_what_follows_them(spark):
    long, short = "password=" + "q7" * 250, "password=" + "q7" * 16
    texts = {k: "." * k + " " + long + " login: bob" for k in range(0, 200, 20)}
    texts |= {1000 + k: "." * k + " " + short + " " + "." * 169 + " login: bob" for k in range(150, 200, 2)}
    for r in secret_spans.secret_report(table(spark, texts)).collect():
        at = texts[r["doc_id"]].index("login")
        assert f"login:{at}:{at + 10}" in r["spans"].split(",")


# The credentials below are made up for the test.
def test_mixed_tokens_are_judged_as_a_whole(spark):
    texts = {1: "login: bob " + "z" * 70 + "B7", 2: "login: bob " + "z" * 70 + "B"}
    spans = {r["doc_id"]: r["spans"] for r in secret_spans.secret_report(table(spark, texts)).collect()}
    assert spans == {1: "login:0:10,mixed:11:83", 2: ""}


# The turns below are made up for the test.
def test_conversations_survive_any_content(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x", "<", "a<|", "", None, "\\<\\\\|im_end|>", "é\n\n", "%0A"]
    rows = [(c, t, role, odd[(c + t) % len(odd)]) for c in range(9) for t, role in enumerate(["user", "assistant", "a\nb%", None])]
    rows += [(None, None, "assistant", "x"), (None, None, "assistant", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.formatted_digest(chat.format_conversations(frame)).collect()}
    for c in {r[0] for r in rows}:
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert found[c]["exact"] and found[c]["n_turns"] == len(turns)
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert found[c]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_null_texts_have_no_shingles():
    hashes, text, counts = near_duplicates.shingle_counts(pa.array(["a b c d e f", None, "", "x"]))
    assert text.tolist() == [0, 0, 3] and counts.tolist() == [1, 1, 1] and len(hashes) == 3


def test_long_shared_passages_are_found_whole(spark):
    """Texts of made-up sentences around stretches that other texts hold too, at any place in them."""
    r = np.random.default_rng(5)
    sentences = lambda seed, n: " ".join(w + r.choice(["", "", "", "", "", "", ".", "!\n"]) for w in words(seed, n))
    shared = [sentences(500 + k, 60) for k in range(4)]
    texts = {k: f"{sentences(600 + k, 30)} {shared[k % 4]} {sentences(700 + k, 30)}" for k in range(40)}
    texts |= {50: texts[7], 51: texts[7], 52: "few words", 53: "few words"}
    found = {(p["doc_id"], p["kept_doc_id"]): (p["start"], p["end"], p["n_words"])
             for p in passages.repeated_passages(table(spark, texts)).collect()}
    expected = {(k, k % 4): (texts[k].index(shared[k % 4]), texts[k].index(shared[k % 4]) + len(shared[k % 4].rstrip()), 60) for k in range(4, 40)}
    assert found == expected | {(k, 7): (0, len(texts[7].rstrip()), 120) for k in (50, 51)}


def test_repeated_words_stay_as_long_as_a_passage(spark):
    texts = {1: "so " * 500, 2: "one two three " * 90, 3: "other words " + "so " * 70}
    found = {(r["doc_id"], r["start"], r["end"]) for r in passages.repeated_passages(table(spark, texts)).collect()}
    second = len("one two three " * 7)
    assert found == {(1, 60, 1499), (2, second, len(texts[2]) - 1), (3, 12, len(texts[3]) - 1)}


@pytest.mark.parametrize("period", range(1, 12))
def test_parts_left_out_were_covered(period):
    first = np.concatenate([np.arange(5, 5 + 30 * period, period), [900, 907, 930]])
    digest = np.array([1] * 30 + [2, 2, 3])
    left = first[passages._without_overlaps(first, digest)]
    for least in (0, 5 + passages.PASSAGE_WORDS):
        words = [{w for at in parts if at >= least for w in range(at, at + passages.PART_WORDS)} for parts in (first, left)]
        assert words[0] == words[1]
    assert len(left) < len(first) or period > passages.PART_WORDS // 2


def test_long_texts_are_encoded_in_blocks(monkeypatch):
    coder = pieces.PieceCoder(pieces.read_pieces(MODEL))
    texts = ["  a few   words, " * 20, "x" * 300 + " y", " " * 100, "one " + " " * 50 + "two"]
    whole = [coder.encode(t).tolist() for t in texts]
    monkeypatch.setattr(pieces, "BLOCK_CHARS", 7)
    assert len(list(coder._blocks(texts[0]))) > 20
    assert [coder.encode(t).tolist() for t in texts] == whole
    assert [coder.decode(coder.encode(t)) for t in texts] == texts

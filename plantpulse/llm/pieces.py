"""SentencePiece encoding and decoding with a merge vocabulary and byte fallback.

The encoder walks over a text once. At each position it keeps the one piece that
can end there: a piece whose pair with the piece before it is what merging the
two would give again. Only as many positions as the longest piece has characters
can still be built upon; when the paths back from all of them meet in one
boundary, the ids up to it are final. Words are taken from the text in blocks. So
of a long text only its ids, as packed numbers, are held beside it. Ids equal those of the SentencePiece library, but for a literal
U+2581, which the library turns into a blank and this encoder keeps as bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from plantpulse.llm.tables import documents

BLANK = "▁"
#: Words that a task remembers, and the longest one worth remembering.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
#: Characters of a text that are split into words at a time.
BLOCK_CHARS = 65_536

_WORDS = re.compile(" +[^ ]*")
_WORD_END = re.compile("(?<! ) ")


def read_pieces(model_file: str) -> list[tuple[str, float, str]]:
    """Text, score and kind (normal, byte or other) of every piece of a model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kind = lambda i: "byte" if model.is_byte(i) else "other" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else "normal"
    return [(model.id_to_piece(i).replace(BLANK, " "), model.get_score(i), kind(i)) for i in range(model.get_piece_size())]


#: Stand for what is no piece: the end of one, and a character that the model lacks.
PART, UNKNOWN = -2, -1


class PieceCoder:
    """Encodes and decodes texts with the pieces of one model."""

    def __init__(self, pieces: list[tuple[str, float, str]]) -> None:
        self.ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == "normal"}
        self.scores = {text: score for text, score, kind in pieces if kind == "normal"}
        self.byte_ids = {int(text[3:5], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == "byte"}
        self.longest = max(map(len, self.ids))
        #: The ids of pieces, and PART for what only ends one.
        self.endings = {text[i:]: self.ids.get(text[i:], PART) for text in self.ids for i in range(len(text))}
        self.texts = [text for text, _, _ in pieces]
        self.lengths = [len(text) for text in self.texts]
        self.bytes_of = [
            bytes([int(text[3:5], 16)]) if kind == "byte" else text.encode() if kind == "normal" else b""
            for text, _, kind in pieces
        ]
        # No piece crosses from a word to the next one's blank, so words can be encoded one by one.
        self.by_word = not any(" " in text.lstrip(" ") for text in self.ids)
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        #: For beginnings of words, the piece that ends at each position.
        self.beginnings: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """A short text's pieces: the best-scored neighbours merge first, of equals the leftmost."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            parts[-best[1]:2 - best[1]] = ["".join(parts[-best[1]:2 - best[1]])]

    def _holds(self, left: int, right: int) -> bool:
        """Whether merging two neighbours' characters gives the two again."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        texts = [self.texts[left] if left >= 0 else "\uffff", self.texts[right]]
        holds = self.pairs[left << 32 | right] = self.merged("".join(texts)) == texts
        return holds

    def _last(self, text: str, end: int, low: int, back) -> int:
        """The piece that ends at ``end``, by the pieces ``back`` that end at earlier positions."""
        endings, pairs = self.endings, self.pairs
        for start in range(end - 1, low - 1, -1):
            piece = endings.get(text[start:end])
            if piece is None:
                break
            if piece >= 0:
                if start == 0:
                    return piece
                holds = pairs.get(back[start] << 32 | piece)
                if holds or holds is None and self._holds(back[start], piece):
                    return piece
        return UNKNOWN

    def _between(self, text: str, start: int, end: int, back) -> list[int]:
        """Ids on the path from ``start`` to ``end``; unknown characters as bytes."""
        ids = []
        while end > start:
            piece = back[end]
            if piece >= 0:
                ids.append(piece)
                end -= self.lengths[piece]
            else:
                ids += [self.byte_ids[b] for b in reversed(text[end - 1].encode())]
                end -= 1
        return ids[::-1]

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text that begins with a blank, given out as soon as they are final."""
        back, done = {0: UNKNOWN}, 0  # by position, the piece that ends there
        for end in range(1, len(text) + 1):
            back[end] = self._last(text, end, max(done, end - self.longest), back)
            if end - done >= 8 * self.longest or end == len(text):
                open_ends = set(range(max(done, end - self.longest + 1), end + 1)) if end < len(text) else {end}
                while len(open_ends) > 1:
                    last = max(open_ends)
                    open_ends.remove(last)
                    open_ends.add(last - (self.lengths[back[last]] if back[last] >= 0 else 1))
                common = open_ends.pop()
                yield from self._between(text, done, common, back)
                back, done = {p: piece for p, piece in back.items() if p >= common}, common

    def _word(self, word: str) -> Iterable[int]:
        """Ids of a word with its blank. Short words that begin alike share the pieces of what they have in common."""
        if len(word) > REMEMBERED_CHARS:
            return self.stream(word)
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        if len(self.beginnings) >= 3 * REMEMBERED:
            self.beginnings.clear()
        beginnings, known = self.beginnings, len(word)
        while known and word[:known] not in beginnings:
            known -= 1
        back = list(beginnings[word[:known]]) if known else [UNKNOWN]
        for end in range(known + 1, len(word) + 1):
            back.append(self._last(word, end, max(0, end - self.longest), back))
            beginnings[word[:end]] = tuple(back)
        ids = self.words[word] = tuple(self._between(word, 0, len(word), back))
        return ids

    def _blocks(self, text: str) -> Iterator[list[str]]:
        """A text's words with the blanks before them, some at a time."""
        if not self.by_word:
            yield [text]
            return
        start = 0
        while start < len(text):
            # A block ends where blanks begin, so that no word is cut.
            cut = _WORD_END.search(text, start + BLOCK_CHARS) if len(text) - start > BLOCK_CHARS else None
            end = cut.start() if cut else len(text)
            yield _WORDS.findall(text, start, end)
            start = end

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; an empty text has none."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        known = self.words.get
        blocks = [np.fromiter(chain.from_iterable([known(w) or self._word(w) for w in words]), dtype=np.int32) for words in self._blocks(" " + text)]
        return blocks[0] if len(blocks) == 1 else np.concatenate(blocks)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _encoded(pieces: list[tuple[str, float, str]]):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column("text").to_pylist()
                ids = [None if t is None else coder.encode(t) for t in texts]
                kept = {c: part.column(c) for c in part.schema.names if c != "text"}
                yield pa.record_batch(kept | {
                    "ids": pa.array(ids, pa.list_(pa.int32())),
                    "n_tokens": pa.array([0 if i is None else len(i) for i in ids], pa.int64()),
                    "exact": pa.array([i is None or coder.decode(i) == t for i, t in zip(ids, texts, strict=True)]),
                })
    return encoded


def _decoded(pieces: list[tuple[str, float, str]]):
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(pieces)
        for batch in batches:
            texts = [None if i is None else coder.decode(np.array(i, dtype=np.int64)) for i in batch.column("ids").to_pylist()]
            kept = {c: batch.column(c) for c in batch.schema.names if c != "ids"}
            yield pa.record_batch(kept | {"text": pa.array(texts, pa.string())})
    return decoded


def _kinds(frame: DataFrame, keep: list[str]) -> str:
    return ", ".join(f"`{c}` {frame.schema[c].dataType.simpleString()}" for c in keep)


def encode_texts(docs: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """``ids``, ``n_tokens`` and ``exact`` (the ids decode to the text) for every
    row, with the columns ``keep`` (default ``doc_id``). The driver reads the
    model file and sends its pieces to the tasks. A null text has null ids and
    no tokens; an empty one has an empty list."""
    keep = list(keep or ["doc_id"])
    return docs.select(*keep, "text").mapInArrow(
        _encoded(read_pieces(model_file)), _kinds(docs, keep) + ", ids array<int>, n_tokens long, exact boolean")


def decode_texts(tokens: DataFrame, model_file: str, keep: list[str] | None = None) -> DataFrame:
    """``text`` of every row's ``ids`` (null: null), with the columns ``keep`` (default ``doc_id``)."""
    keep = list(keep or ["doc_id"])
    return tokens.select(*keep, "ids").mapInArrow(_decoded(read_pieces(model_file)), _kinds(tokens, keep) + ", text string")


def token_ids_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents, by the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return encode_texts(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

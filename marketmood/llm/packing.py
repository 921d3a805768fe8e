"""Packing of tokenized documents into training windows of several lengths.

Each partition packs its own documents, so nothing is shuffled:

1.  A document longer than the largest window gives whole windows of that size;
    what is left of it, like any shorter document, is routed to the tier of the
    smallest window that holds it.
2.  Tiers are packed from the longest piece down.  The gap that a piece leaves is
    filled with the longest shorter pieces that fit, and closed by cutting one
    more; so every window is full.
3.  Windows of one size are dealt to step groups of equal token counts.

Only the last few tokens of a partition may leave a window partly empty.

Defined cases: a null text is empty and gives only its end token; rows with the
same id are packed separately; ids of windows and steps are unique, not gapless.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from marketmood.llm.rows import map_rows
from marketmood.sources.tables import table_path

TIERS = (64, 128, 256, 512, 1024, 2048)
END = 1
STEP_TOKENS = 1 << 16
POOL_TOKENS = 1 << 20  # pieces that wait for a place in a window, per task
CACHED_WORDS = 350_000  # at least, and twice as many at most
WORD_END = "</w>"
WIDTH = 4  # bytes of an id

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "window_tokens int, step_group long")


class WordIds:
    """Token ids, as little-endian bytes, of strings between white space.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its strings in a row.  Each string is tokenized once; capitals and a
    closing stop or comma don't make a new one.  Strings that have not been met for
    ``CACHED_WORDS`` others are forgotten.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.closes[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if text.isascii() and "<|" not in text:
            text = text.lower()  # as the tokenizer does
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        if len(self.known) > CACHED_WORDS:
            self.known, self.before = {}, self.known
        self.look_up(set(words))
        return b"".join(map(self.known.__getitem__, words))

    def look_up(self, words: set[str]) -> None:
        """Makes all ``words`` known."""
        known, before = self.known, self.before
        if new := [w for w in words if w not in known]:
            known.update({w: before[w] for w in new if w in before})
            if new := [w for w in new if w not in known]:
                parts = [self.parts(w) for w in new]
                self.learn([p for p in {p for pair in parts for p in pair} if p not in known])
                known.update({w: known[stem] + known[mark] for w, (stem, mark) in zip(new, parts, strict=True)})

    def learn(self, words: list[str]) -> None:
        """Plain words are tokenized as one text, cut where a word ends; others one by one."""
        plain = [w for w in words if w.isalpha() and w.isascii()]
        others = [w for w in words if not (w.isalpha() and w.isascii())]
        together, *found = self.tokenizer.encode_batch_fast([" ".join(plain), *others], add_special_tokens=False)
        ids = np.array(together.ids, np.uint32)
        data, ends = ids.tobytes(), ((np.flatnonzero(self.closes[ids]) + 1) * WIDTH).tolist()
        self.known.update({w: data[start:end] for w, start, end in zip(plain, [0, *ends], ends, strict=False)})
        self.known.update({w: array("I", f.ids).tobytes() for w, f in zip(others, found, strict=True)})

    @staticmethod
    def parts(word: str) -> tuple[str, str]:
        """The word in lower case, and apart from it a stop or comma that follows a letter or digit.

        What may name a special token keeps its case, which tells it from ordinary text.
        """
        mark = word[-1] if word[-1:] in (".", ",") and word[-2:-1].isalnum() else ""
        stem = word[:-1] if mark else word
        return (stem.lower() if stem.isascii() and "<|" not in stem else stem), mark


@lru_cache(maxsize=1)
def word_ids(model: str) -> WordIds:
    """Kept by a Python worker from task to task."""
    return WordIds(model)


class Packer:
    """Packs pieces ``(length, doc_id, start, doc_tokens, ids)`` into full windows; ``first_id`` starts its ids."""

    def __init__(self, first_id: int):
        self.pool: list[tuple] = []  # sorted by length
        self.waiting = 0
        self.windows = count(first_id)
        self.steps = count(first_id)
        self.step_of: dict[int, tuple[int, int]] = {}  # window size: current step, tokens left in it

    def window(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Output rows of one window."""
        size = next(t for t in TIERS if t >= sum(p[0] for p in pieces))
        step, left = self.step_of.get(size, (0, 0))
        if left < size:
            step, left = next(self.steps), STEP_TOKENS
        self.step_of[size] = (step, left - size)
        number, offset = next(self.windows), 0
        for length, doc_id, start, doc_tokens, ids in pieces:
            yield doc_id, start, length, zlib.crc32(ids), doc_tokens, number, offset, size, step
            offset += length

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // WIDTH
        for start in range(0, total, TIERS[-1]):
            part = ids[start * WIDTH:(start + TIERS[-1]) * WIDTH]
            piece = (len(part) // WIDTH, doc_id, start, total, part)
            if piece[0] == TIERS[-1]:
                yield from self.window([piece])
            else:
                insort(self.pool, piece, key=lambda p: p[0])
                self.waiting += piece[0]
        if self.waiting > POOL_TOKENS:
            yield from self.pack()

    def take(self, gap: int) -> tuple:
        """The longest waiting piece that fits into ``gap``, else the first part of the shortest."""
        at = bisect_right(self.pool, gap, key=lambda p: p[0])
        if at:
            return self.pool.pop(at - 1)
        length, doc_id, start, total, ids = self.pool.pop(0)
        rest = (length - gap, doc_id, start + gap, total, ids[gap * WIDTH:])
        self.pool.insert(bisect_left(self.pool, rest[0], key=lambda p: p[0]), rest)
        return gap, doc_id, start, total, ids[:gap * WIDTH]

    def pack(self) -> Iterator[tuple]:
        """Full windows, from the longest piece down, until the waiting pieces no longer fill one."""
        while self.pool:
            size = next(t for t in TIERS if t >= self.pool[-1][0])
            if self.waiting < size:
                return
            pieces = [self.pool.pop()]
            while gap := size - sum(p[0] for p in pieces):
                pieces.append(self.take(gap))
            self.waiting -= size
            yield from self.window(pieces)

    def finish(self) -> Iterator[tuple]:
        """The rest, cut into ever smaller full windows; at most the last one is not full."""
        yield from self.pack()
        while self.pool:
            size = next((t for t in reversed(TIERS) if t <= self.waiting), self.waiting)
            pieces = []
            while gap := size - sum(p[0] for p in pieces):
                pieces.append(self.take(gap))
            self.waiting -= size
            yield from self.window(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per piece of a document: its place in the document and in its window, and a checksum of its ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary: a few MB

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        words, packer = word_ids(model.value), Packer(TaskContext.get().partitionId() << 33)
        for doc_id, text in rows:
            yield from packer.add(doc_id, words.encode(text or "") + END.to_bytes(WIDTH, "little"))
        yield from packer.finish()

    return map_rows(docs.select("doc_id", "text"), run, SCHEMA)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed with the word-end vocabulary below ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(table_path(base_dir, "documents")),
                          os.path.join(folder, "word_bpe_49k.json"))

"""Chat transcripts as training text, with a mask of what the model is to learn.

The turns of a conversation, in order, become one text: an opening mark, then for each
turn a header that names its role, the turn's text and an end mark.  Marks that occur
inside a text are escaped with a backslash after their first character, so the turns can be
read back exactly.  The mask covers the texts of one role, without marks.

The text is put together by column.  All turns of a batch give one array of segment
lengths; their running sum gives each segment's place, and headers and contents are
copied to their places in one buffer, which becomes the Arrow column.

A conversation of more than ``LONGEST`` turns gives several texts, in order of ``block`` (turn
number over ``LONGEST``) and ``piece``.  Blocks are formatted by separate tasks and pieces have
bounded size, however long a conversation is.

Defined cases: a null text or role is empty; turns of the same number are ordered by role,
then text (null first), and repeated rows are turns of their own; a null turn number comes
just before 0; turns without conversation id form one conversation; an empty table gives no
rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm.joins import written
from marketmood.llm.rows import map_rows

OPEN, END = "<s>", "</s>"
HEADERS = {"user": "[INST]", "assistant": "[/INST]", "system": "[SYS]"}
OTHER_ROLE = ("[ROLE]", "[/ROLE]")  # around the name of any other role
MARK = r"([<\[])(\\*)(/?s>|/?INST\]|SYS\]|/?ROLE\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|SYS\]|/?ROLE\])"
TURN = re.compile(r"(\[INST\]|\[/INST\]|\[SYS\]|\[ROLE\](.*?)\[/ROLE\])(.*?)</s>", re.DOTALL)
LONGEST = 1000
FORMATTED = "conv_id long, block long, piece int, text string, learned array<struct<start:int,end:int>>"


def escaped(texts: pa.Array) -> pa.Array:
    """``texts`` with a backslash more in everything that looks like a mark, escaped or not."""
    return pc.replace_substring_regex(texts, MARK, r"\1\\\2\3")


def unescaped(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2\3", text)


def header(role: str) -> str:
    return HEADERS.get(role) or OTHER_ROLE[0] + escaped(pa.array([role]))[0].as_py() + OTHER_ROLE[1]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts, the end included."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def _copy(out: np.ndarray, places: np.ndarray, data: np.ndarray, starts: np.ndarray, which: np.ndarray) -> None:
    """Copies segment ``which[i]`` of ``data`` to ``places[i]`` of ``out``, all at once."""
    lengths = (starts[1:] - starts[:-1])[which]
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(places, lengths) + within] = data[np.repeat(starts[which], lengths) + within]


def assembled(first: np.ndarray, roles: pa.Array, texts: pa.Array, learned: str) -> tuple[pa.Array, pa.Array]:
    """The formatted texts of turns in a row, and the spans to learn in each, in code points.

    ``first`` is true for the turns that open a text.
    """
    names = roles.dictionary_encode()
    known, role = names.dictionary.to_pylist(), names.indices.to_numpy()
    # Two headers per role: the second one also opens the text.
    headers, header_starts = _bytes(pa.array([start + header(name) for start in ("", OPEN) for name in known]))
    which = role + len(known) * first
    contents, content_starts = _bytes(escaped(texts))
    ends, end_starts = _bytes(pa.array([END]))
    lengths = np.stack([np.diff(header_starts)[which], np.diff(content_starts), np.full(len(role), len(END))], axis=1)
    stops = np.cumsum(lengths).reshape(lengths.shape)
    places = stops - lengths
    out = np.empty(stops[-1, -1], np.uint8)
    _copy(out, places[:, 0], headers, header_starts, which)
    _copy(out, places[:, 1], contents, content_starts, np.arange(len(role)))
    _copy(out, places[:, 2], ends, end_starts, np.zeros(len(role), int))

    opens = np.flatnonzero(first)
    offsets = np.append(places[opens, 0], len(out))
    result = pa.StringArray.from_buffers(len(opens), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out))
    chars = np.append(0, np.cumsum((out & 0xC0) != 0x80))  # code points before each byte
    mine = np.flatnonzero(role == known.index(learned)) if learned in known else np.zeros(0, int)
    owner = np.cumsum(first) - 1
    base = chars[offsets[owner[mine]]]
    spans = pa.StructArray.from_arrays(
        [pa.array((chars[places[mine, 1]] - base).astype(np.int32)), pa.array((chars[stops[mine, 1]] - base).astype(np.int32))],
        names=["start", "end"])
    counts = np.bincount(owner[mine], minlength=len(opens))
    return result, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), spans)


def _formatted(batches: Iterable[pa.RecordBatch], learned: str) -> Iterator[pa.RecordBatch]:
    """Formats sorted turns batch by batch; the last piece of a batch waits for turns that may belong to it."""
    waiting, waiting_piece = None, 0
    for batch in chain(batches, [None]):
        rows = pa.concat_batches([b for b in (waiting, batch) if b is not None]) if waiting or batch else None
        if not rows:
            continue
        key = [rows.column(c).dictionary_encode(null_encoding="encode").indices.to_numpy() for c in ("conv_id", "block")]
        place = np.arange(len(rows))
        changes = np.r_[True, np.any([k[1:] != k[:-1] for k in key], axis=0)]
        group_start = np.maximum.accumulate(np.where(changes, place, 0))
        piece = (place - group_start) // LONGEST + np.where(group_start == 0, waiting_piece, 0)
        first = (place - group_start) % LONGEST == 0
        stop = len(rows) if batch is None else int(np.flatnonzero(first)[-1])
        waiting, waiting_piece = rows.slice(stop), piece[min(stop, len(rows) - 1)]
        if stop:
            opens, ready = np.flatnonzero(first[:stop]), rows.slice(0, stop)
            roles, texts = (pc.fill_null(ready.column(c), "") for c in ("role", "text"))
            yield pa.RecordBatch.from_arrays(
                [ready.column("conv_id").take(pa.array(opens)), ready.column("block").take(pa.array(opens)),
                 pa.array(piece[opens].astype(np.int32)), *assembled(first[:stop], roles, texts, learned)],
                names=["conv_id", "block", "piece", "text", "learned"])


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """``conv_id``, ``block``, ``piece``, formatted ``text`` and the spans of it to learn, in code points.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``learned`` is the role to learn from.
    """
    block = F.coalesce(F.floor(F.col("turn") / LONGEST), F.lit(0)).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), block.alias("block"), "turn", "role", "text")
    return rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "turn", "role", "text") \
        .mapInArrow(lambda batches: _formatted(batches, learned), FORMATTED)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted text."""
    names = {mark: role for role, mark in HEADERS.items()}
    for mark, other, content in TURN.findall(text):
        yield names.get(mark, unescaped(other)), unescaped(content)


def _summaries(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, texts in groupby(pieces, key=itemgetter(0)):
        n_turns, chars, to_learn = 0, 0, 0
        turns, learned = hashlib.sha256(), hashlib.sha256()
        for _, text, spans in texts:
            chars += len(text)
            for role, content in read_turns(text):
                n_turns += 1
                turns.update(f"{role}\n{content}\n".encode())
            for span in spans:
                content = unescaped(text[span["start"]:span["end"]])
                to_learn += len(content)
                learned.update(content.encode())
        yield conv_id, n_turns, turns.hexdigest(), to_learn, learned.hexdigest(), chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted texts hold: turns and learned text, counted and digested."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "block", "piece")
    return map_rows(ordered.select("conv_id", "text", "learned"), _summaries,
                    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats all conversations, writes them, and digests what the written texts hold."""
    return conversation_digests(written(format_conversations(turns)))

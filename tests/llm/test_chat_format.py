"""Formatted chats read back exactly. All turns are made up, many of them to look like the template's marks."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pyarrow as pa
import pytest

from marketmood.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, block int, piece string"
PIECES = ["</s>", "<s>", "[INST]", "[/INST]", "[SYS]", "[ROLE]", "[/ROLE]", "\\", "<", "[", "]", "s>", "/", "é", "𝄞", "\n", " ok ", "\x00"]


def made_turns() -> list[tuple]:
    rng = random.Random(8)
    rows = [(i // 5, i % 5, rng.choice(["user", "assistant", "system", "tool", "", None, "[/ROLE]</s>"]),
             rng.choice([None, "", "".join(rng.choices(PIECES, k=rng.randrange(12)))])) for i in range(600)]
    rows += [(7000, i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(2500)]
    rows += [(7001, None, "user", f"unnumbered {i}") for i in range(1200)] + [(7002, 0, "assistant", "long </s> " * 50_000)]
    return [*rows, *rows[:9], (3, None, "user", "first"), (3, -4, "assistant", "before"), (None, 0, "user", "nowhere")]


def in_order(rows: list[tuple]) -> list[tuple]:
    first = lambda v: (v is not None, v or 0)
    text = lambda v: (v is not None, (v or "").encode())
    return sorted(rows, key=lambda r: (first(r[0]), -0.5 if r[1] is None else r[1], text(r[2]), text(r[3])))


def digest(texts) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.mark.parametrize("batch", ["10000", "7"])
def test_turns_and_learned_texts_read_back(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rows = made_turns()
    want = {}
    for conv_id, turns in groupby(in_order(rows), key=lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        learned = [text for role, text in turns if role == "assistant"]
        want[conv_id] = (len(turns), digest(f"{r}\n{t}\n" for r, t in turns), sum(map(len, learned)), digest(learned))
    try:
        df = spark.createDataFrame([(*r, 1, "p") for r in rows], SCHEMA).repartition(4)
        got = {r[0]: tuple(r)[1:5] for r in chat_format.formatted_conversations(df).collect()}
        assert got == want
        sizes = {(r.conv_id, r.block, r.piece): len(list(chat_format.read_turns(r.text)))
                 for r in chat_format.format_conversations(df).where("conv_id >= 7000").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sizes == {(7000, 0, 0): 1000, (7000, 1, 0): 1000, (7000, 2, 0): 500, (7001, 0, 0): 1000, (7001, 0, 1): 200, (7002, 0, 0): 1}


def test_marks_in_a_text_are_escaped():
    texts = pa.array(["</s>", "<\\/s>", "[INST] and [\\\\INST]", "plain < [x]"])
    made = chat_format.escaped(texts).to_pylist()
    assert made == ["<\\/s>", "<\\\\/s>", "[\\INST] and [\\\\\\INST]", "plain < [x]"]
    assert [chat_format.unescaped(t) for t in made] == texts.to_pylist()


def test_no_turns_give_no_text(spark):
    assert chat_format.formatted_conversations(spark.createDataFrame([], SCHEMA)).count() == 0

"""Each operator against a plain Python version of its rule, over the same small rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import pytest
from made_documents import BOILERPLATE, ITEM, prose, rows
from pyspark.sql import functions as F

from marketmood.llm import (
    decontamination,
    fingerprints,
    packing,
    repeated_lines,
    repeated_passages,
)

NULL = -(1 << 63)


def test_repeated_lines_equal_a_plain_count(docs, no_docs):
    holders = defaultdict(set)
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))
    for d, t in rows():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(NULL if d is None else d)
    want = Counter()
    for d, t in rows():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or (NULL if d is None else d) == max(holders[key(x)])]
        want[d, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = repeated_lines.drop_repeated_lines(docs).select("doc.doc_id", "kept", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, got)) == want and any(r.n_dropped for r in got)
    clean = repeated_lines.without_repeated_lines(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert repeated_lines.drop_repeated_lines(no_docs).count() == 0


def test_repeated_passages_equal_a_plain_search(docs, no_docs):
    first, n = {}, repeated_passages.WINDOW
    place = lambda d: NULL if d is None else d
    words = [(d, (t or "").split()) for d, t in rows()]
    for d, w in words:
        for i in range(len(w) - n + 1):
            first[tuple(w[i:i + n])] = min(place(d), first.get(tuple(w[i:i + n]), place(d)))
    want = Counter()
    for d, w in words:
        covered = {j for i in range(len(w) - n + 1) if first[tuple(w[i:i + n])] < place(d) for j in range(i, i + n)}
        want[d, " ".join(x for j, x in enumerate(w) if j not in covered), len(w), len(covered)] += 1
    got = repeated_passages.drop_repeated_passages(docs).collect()
    assert Counter(map(tuple, got)) == want and any(r.n_removed for r in got)
    assert repeated_passages.drop_repeated_passages(no_docs).count() == 0


def test_leaks_hold_most_of_an_items_shingles(spark, docs, no_docs):
    partly = " ".join(ITEM.split()[:12]) + " " + prose(97, 12)
    items = spark.createDataFrame([(1, ITEM.upper() + "."), (2, partly), (3, "too short"), (4, None), (1, ITEM.upper() + ".")],
                                  "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(71, 1, 1.0)]
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontamination.find_leaks(no_docs, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_fingerprints_follow_running_text(spark):
    text = " ".join(f"the {a} of {b}" for a, b in zip(prose(1, 80).split(), prose(2, 80).split(), strict=True))
    half = text[:len(text) // 2] + prose(3, 100)
    df = spark.createDataFrame([(text, text, half), (None, "", "x"), ("menu", "home", "menu")], "a string, b string, c string")
    for c in "abc":
        df = fingerprints.signatures(df, c, f"s{c}")
    near = df.select(*[fingerprints.likeness(F.col("sa"), F.col(s), 0.1) for s in ("sb", "sc")]).collect()
    assert near[0][0] == 1.0 and 0.3 < near[0][1] < 0.7
    assert tuple(near[1]) == (1.0, 0.0) and tuple(near[2]) == (0.0, 1.0)


def test_packing_keeps_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    ids = {d: model.encode(t or "", add_special_tokens=False).ids + [1] for d, t in rows() if d is not None and d != 31}
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for d, whole in ids.items():
        at = 0
        for r in sorted(pieces[d], key=lambda r: r.start):
            part = b"".join(i.to_bytes(4, "little") for i in whole[at:at + r.length])
            assert r.start == at and r.ids_crc32 == zlib.crc32(part) and r.doc_tokens == len(whole)
            at += r.length
        assert at == len(whole)
    part_full = 0
    for held in windows.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:i]) for i in range(len(held))]
        part_full += sum(r.length for r in held) < held[0].window_tokens
    assert part_full <= 3  # one per partition
    assert packing.pack_documents(no_docs, path).count() == 0


def test_ids_equal_the_tokenizers_whatever_the_cache_holds(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "CACHED_WORDS", 300)
    with open(path, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    odd = ["a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>. <|endoftext|>", "don't İstanbul ǅ ﬁ x</w> A.b, 3.5, é. \x0b\xa0z  ", "", " "]
    for text in [*odd, *[prose(i, 200).title() for i in range(12)], *odd, BOILERPLATE]:
        assert words.encode(text) == b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids), text

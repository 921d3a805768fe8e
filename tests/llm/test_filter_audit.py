"""The filter audit against running every order of the filters, document by document."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from made_documents import prose

from marketmood.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, mask int, part string, _first int"


def made_documents() -> list[tuple]:
    """Documents that fail no, one or several filters; the odd characters and copies are made up for it."""
    texts = [prose(1, 60), prose(2, 20), "same word " * 40, prose(3, 60).upper(), prose(4, 60) + " 5$", None, "", " \n\t ",
             "\x0b" + prose(5, 49) + "\x0c", "é\xa0É " * 30, prose(6, 9000) + " #", prose(1, 60)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts * 4)]
    return [*rows, rows[0], rows[3], (None, prose(1, 60), "s0"), (None, None, None), (-5, prose(2, 20), "s1")]


def failures(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return "".join(name for name, fails in tests.items() if fails)


def expected(rows: list[tuple], labels: dict) -> dict:
    out, removed_at_all = defaultdict(Counter), Counter()
    for order in permutations("ABCDE"):
        for doc_id, text, source in rows:
            repeats = doc_id is not None and any(
                i is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in rows)
            failed, gone = failures(text or "") + "E" * repeats, False
            for step, name in enumerate(order, 1):
                count = out[source or "", "".join(order), step]
                count["redundant"] += gone and name in failed
                count["unique_fails"] += failed == name
                if name in failed and not gone:
                    gone = True
                    count["removed"] += 1
                    removed_at_all[source or "", name] += 1
                    good, toxic = labels.get(doc_id, (0, 0))
                    count["good_lost"] += good
                    count["toxic_lost"] += toxic
                count["kept"] += not gone
    for (part, order, step), count in out.items():
        count["shapley"] = removed_at_all[part, order[step - 1]]
    return out


def test_equal_to_running_every_order(spark):
    rows = made_documents()
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 40, 2)}
    marks = [(i, *map(int, m)) for i, m in labels.items()] + [(0, 0, 0), (999, 1, 1), (None, 1, 1), (1, None, None)]
    docs = spark.createDataFrame([(*r, 1, "p", 2) for r in rows], SCHEMA).repartition(5)
    got = filter_audit.filter_interactions(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    want = expected(rows, labels)
    assert len(got) == len(want) == 4 * 120 * 5
    for row in got:
        key = row.part, row.filter_order, row.step
        assert {c: row[c] for c in want[key]} == dict(want[key]), key


def test_sketch_clears_only_unique_digests(spark):
    digests = np.random.default_rng(4).integers(-(1 << 63), 1 << 63, 200_000, dtype=np.int64)
    rows = [int(d) for d in digests] + [int(d) for d in digests[:500]] * 3
    df = spark.createDataFrame([(d,) for d in rows], "digest long").repartition(7)
    possible = Counter(r.digest for r in df.where(filter_audit.possibly_repeated(df)).collect())
    assert all(possible[int(d)] == 4 for d in digests[:500])
    assert len(possible) < 600


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(spark.createDataFrame([], SCHEMA), labels).count() == 0

"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find what is written in the usual form.  A character tagger then looks for
the same kinds in other forms (a phone number without its plus, a spaced address).
It is trained on windows from a bounded sample of texts, half of them with pattern
matches however rare those are, some of them rewritten into such forms.

Texts are cut into overlapping windows.  A window without a digit and without an @
cannot hold any of the kinds and is not tagged.  Where windows overlap, their label
scores are added, weighted towards the middle of a window, and each connected stretch
is decoded as one sequence; so a span across windows comes out whole.

Defined cases: null texts are empty; pattern spans always stay, and the tagger only
adds spans that touch none of them; if no text has a pattern match, there is
nothing to learn and the patterns stand alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.llm import tagger
from marketmood.llm.joins import written
from marketmood.llm.rows import map_rows
from marketmood.llm.spans import Span, digest, joined, without_overlaps
from marketmood.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")

WINDOW, STRIDE = 96, 64
SAMPLE_DOCS, SAMPLE_WINDOWS = 4_000, 2_500
WEIGHTS = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32) / WINDOW
TEXTS_AT_ONCE = 128


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; every @ is looked at once, however long the text before it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def patterned(text: str) -> list[Span]:
    """Spans in the usual form, by kind, then start."""
    if not TELLING.search(text):
        return []
    found = list(emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text)
              if 13 <= len(m[0]) <= 37 and 13 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged stretch has what its kind needs in any form."""
    n = len(digits_of(text))
    return {"email": "@" in text and "." in text, "ip": 4 <= n <= 12 and len(re.findall("[0-9]+", text)) == 4,
            "card": 13 <= n <= 19, "phone": 9 <= n <= 15}[kind]


# ---- training


def _examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Windows around each match, and around numbers that are none, with the matches inside."""
    for key, text in rows:
        found = patterned(text)
        middles = [(s + e) // 2 for _, s, e in found] + [m.start() for m in islice(TELLING.finditer(text), 0, None, 40)]
        for k, middle in enumerate(middles):
            start = max(0, middle - 20 - (key + 31 * k) % 56)
            inside = [(kind, s - start, e - start) for kind, s, e in found if s >= start and e <= start + WINDOW]
            yield (key + k) % (1 << 31), text[start:start + WINDOW], joined(inside)


def _other_form(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """The window with its first match written another way."""
    if not spans:
        return text, spans
    kind, start, end = min(spans, key=lambda s: s[1])
    old = text[start:end]
    forms = {"phone": (old.lstrip("+"), old[1:].replace(" ", "-")), "email": (old.replace("@", " @ "), old.replace("@", "@ ")),
             "ip": (old.replace(".", " . "), old.replace(".", "-")), "card": (old.replace(" ", "."), old.replace("-", "/"))}
    new = forms[kind][turn % 2]
    shift = len(new) - len(old)
    moved = [(k, s + shift * (s > start), e + shift * (e > start)) for k, s, e in spans]
    return text[:start] + new + text[end:], [s for s in moved if s[2] <= WINDOW]


def _arrays(windows: list[tuple[str, list[Span]]]) -> tuple[np.ndarray, np.ndarray]:
    """Classes and labels; label 0 is none, then begin and inside of each kind."""
    codes = np.stack([tagger.encode(text[:WINDOW].ljust(WINDOW)) for text, _ in windows])
    labels = np.zeros(codes.shape, np.int64)
    for row, (_, spans) in zip(labels, windows, strict=True):
        for kind, start, end in spans:
            row[start:end] = 2 + 2 * KINDS.index(kind)
            row[start] = 1 + 2 * KINDS.index(kind)
    return codes, labels


def fit(docs: DataFrame, max_docs: int = SAMPLE_DOCS, max_windows: int = SAMPLE_WINDOWS) -> tagger.Parameters | None:
    """Trains on at most ``max_windows`` windows of at most ``max_docs`` texts, half with and half without a match, by a hash of their id."""
    known = docs.select("doc_id", "text").where("doc_id is not null").where(F.col("text").rlike("[0-9@]"))
    marked = written(map_rows(known, lambda rows: ((key, bool(patterned(text))) for key, text in rows), "key long, matched boolean"))
    with_match, without = (marked.where(F.col("matched") == m).select(F.col("key").alias("doc_id"))
                           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2) for m in (True, False))
    telling = with_match.union(without).distinct()
    texts = known.join(F.broadcast(telling), "doc_id") \
        .select(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)).alias("key"), "text")
    rows = map_rows(texts, _examples, "key long, text string, spans string").orderBy("key", "text").limit(max_windows).collect()
    windows = [(r.text, [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in r.spans.split(",") if x)]) for r in rows]
    if not any(spans for _, spans in windows):
        return None
    windows = [_other_form(*w, turn // 3) if turn % 3 == 0 else w for turn, w in enumerate(windows)]
    return tagger.train(*_arrays(windows), n_labels=1 + 2 * len(KINDS))


# ---- tagging


def tagged(texts: list[str], model: tagger.Parameters) -> list[list[Span]]:
    """Spans the tagger sees in each text."""
    places, windows = [], []
    for number, text in enumerate(texts):
        # Windows start at multiples of the stride; a telling character lies in up to two of them.
        slots = {s for m in TELLING.finditer(text) for s in (m.start() // STRIDE, (m.start() - WINDOW + STRIDE) // STRIDE)}
        for slot in sorted(s for s in slots if s >= 0):
            places.append((number, slot))
            windows.append(tagger.encode(text[slot * STRIDE:slot * STRIDE + WINDOW].ljust(WINDOW)))
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    scores = np.concatenate([tagger.emissions(model, np.stack(windows[i:i + 512])) for i in range(0, len(windows), 512)], axis=1)
    scores *= WEIGHTS[:, None, None]
    # Neighbouring windows of a text form one stretch.
    stretches = [[i for i, _ in run] for _, run in groupby(enumerate(places), lambda x: (x[1][0], x[1][1] - x[0]))]
    stretches.sort(key=len)
    for at in range(0, len(stretches), 256):
        group = stretches[at:at + 256]
        length = (len(group[-1]) - 1) * STRIDE + WINDOW
        total = np.zeros((length, len(group), scores.shape[2]), np.float32)
        total[..., 0] = 1e-3  # past the end of a stretch: no label
        for column, run in enumerate(group):
            for k, i in enumerate(run):
                total[k * STRIDE:k * STRIDE + WINDOW, column] += scores[:, i]
        for run, path in zip(group, tagger.decode(model, total), strict=True):
            number, slot = places[run[0]]
            for start in np.flatnonzero(path % 2 == 1).tolist():
                end = start + 1
                while end < length and path[end] == path[start] + 1:
                    end += 1
                first, kind = slot * STRIDE + start, KINDS[path[start] // 2]
                piece = texts[number][first:slot * STRIDE + end]
                last = first + len(piece.rstrip(" .,;:\n"))
                if plausible(kind, texts[number][first:last]):
                    found[number].append((kind, first, last))
    return found


def find_personal_data(docs: DataFrame, model: tagger.Parameters | None) -> DataFrame:
    """Per row of ``docs``: counts of each pattern, a digest of their spans, and all spans as text."""

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        while chunk := list(islice(rows, TEXTS_AT_ONCE)):
            texts = [text or "" for _, text in chunk]
            more = tagged(texts, model) if model else [[] for _ in texts]
            for (doc_id, _), text, added in zip(chunk, texts, more, strict=True):
                base = patterned(text)
                spans = sorted(base + without_overlaps(added, base), key=lambda s: (KINDS.index(s[0]), s[1]))
                yield doc_id, *(sum(s[0] == k for s in base) for k in KINDS), digest(base), joined(spans)

    return map_rows(docs.select("doc_id", "text"), scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                                         "base_sha256 string, spans string")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return find_personal_data(docs, fit(docs))

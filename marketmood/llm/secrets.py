"""Secrets in texts: assigned credentials, access keys, long hex strings and other strings of high entropy.

Three patterns find what looks like a secret by its form.  Then every string of
at least ``WINDOW`` characters from the alphabets of keys is measured: a window
slides over it, counts are kept up to date as characters enter and leave, and the
Shannon entropy of the window is compared with the limit of its character class.
Numbers have no limit.  Windows that touch a match of the allow-list (placeholders,
published checksums) are left alone, the rest of such a string is not.

Defined cases: a null text is empty; spans of one kind never overlap; a string of
high entropy that touches a span found by form is not reported twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame, SparkSession

from marketmood.llm.rows import map_rows
from marketmood.llm.spans import Span, digest, joined, without_overlaps
from marketmood.sources.tables import table_path

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # runs are taken whole, so this is every run of that length
KINDS = ("assign", "access", "hex")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character class of a string, and the least bits per character that make it suspicious.
CLASSES = (
    (re.compile(r"[0-9]+"), None),  # numbers are no secrets
    (re.compile(r"[0-9A-Fa-f-]+"), 3.0),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).+"), 3.7),
    (re.compile(r".+"), 3.8),  # letters only: long words stay below
)
CHECKSUMS = "|".join(  # in hex or base64, no longer than the checksum is
    rf"sha{name}[-_=](?:[0-9a-f]{{{2 * size}}}|[a-z0-9+/_-]{{1,{-(-4 * size // 3)}}}={{0,2}})"
    for name, size in ((1, 20), (256, 32), (384, 48), (512, 64)))
ALLOWED = re.compile(rf"example|sample|placeholder|dummy|changeme|your[_-]|{CHECKSUMS}|(.)\1{{7,}}", re.IGNORECASE)


def patterned(text: str) -> list[Span]:
    """Spans found by form, ordered by start, then kind."""
    lowered = text.lower()
    found = [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def highest_entropy(string: str, window: int = WINDOW) -> float:
    """The most bits per character of any ``window`` characters in a row."""
    weight = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, least = 0.0, float("inf")  # total: sum of n * log2(n); the entropy falls as it grows
    for i, char in enumerate(string):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= window:
            n = counts[string[i - window]]
            counts[string[i - window]] = n - 1
            total -= weight[n] - weight[n - 1]
        if i >= window - 1:
            least = min(least, total)
    return log2(window) - least / window


def _not_allowed(string: str) -> Iterator[str]:
    """The parts of ``string`` between matches of the allow-list that fill a window."""
    start = 0
    for m in ALLOWED.finditer(string):
        if m.start() - start >= WINDOW:
            yield string[start:m.start()]
        start = m.end()
    if len(string) - start >= WINDOW:
        yield string[start:]


def _suspicious(part: str) -> bool:
    limit = next(bits for form, bits in CLASSES if form.fullmatch(part))
    return limit is not None and highest_entropy(part) >= limit


def random_looking(text: str) -> list[Span]:
    """Strings with a window that the allow-list does not touch and whose entropy reaches the limit of its class."""
    return [("entropy", *m.span()) for m in CANDIDATE.finditer(text) if any(map(_suspicious, _not_allowed(m[0])))]


def _scan(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text in rows:
        base = patterned(text or "")
        spans = sorted(base + without_overlaps(random_looking(text or ""), base), key=lambda s: s[1])
        yield (doc_id, *(sum(s[0] == kind for s in base) for kind in KINDS), digest(base), joined(spans))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: counts of each pattern, a digest of their spans, and all spans as text."""
    return map_rows(docs.select("doc_id", "text"), _scan,
                    "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(spark.read.parquet(table_path(base_dir, "documents")))

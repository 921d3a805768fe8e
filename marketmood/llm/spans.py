"""Spans found in a text: ``(kind, start, end)`` in code points, end exclusive, and their digest."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def without_overlaps(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """Those of ``spans`` that share no character with any of ``taken``."""
    taken = list(taken)
    return [s for s in spans if not any(s[1] < t[2] and t[1] < s[2] for t in taken)]

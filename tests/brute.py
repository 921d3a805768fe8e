"""Brute-force Python readings of the decoding and aggregation rules, for the tests."""

from __future__ import annotations

import ast
import datetime as dt
import json
import math
import re

UTC = dt.timezone.utc


def lenient(text):
    """Standard JSON (NaN allowed), else a single-quoted Python-style dictionary; None when unreadable."""
    if text is None:
        return None
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        pass
    try:
        return ast.literal_eval(re.sub(r"\bNaN\b", "None", text))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def strict(text):
    """Standard JSON only: no NaN, no single quotes."""
    def no_constants(name):
        raise ValueError(name)
    try:
        return json.loads(text, parse_constant=no_constants)
    except (ValueError, TypeError):
        return None


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def as_double(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) or math.isinf(f) else f
    if isinstance(v, str):
        try:
            f = float(v)
        except ValueError:
            return None
        return None if math.isnan(f) or math.isinf(f) else f
    return None


def epoch_ts(v):
    n = as_int(v) if not isinstance(v, str) else None
    if n is None:
        return None
    return dt.datetime.fromtimestamp(n, UTC).replace(tzinfo=None)


def envelope_body(value_text):
    env = lenient(value_text)
    if not isinstance(env, dict) or not isinstance(env.get("payload"), str):
        return None, None
    body = lenient(env["payload"])
    return (env, body) if isinstance(body, dict) else (None, None)


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)

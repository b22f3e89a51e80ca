"""Fuzzy ratios of two strings, as defined in :mod:`catalink.functions.fuzzy`."""

from __future__ import annotations

import re

_LATIN1_HIGH = dict.fromkeys(range(128, 256))
_NOT_ALNUM = re.compile(r"[\W_]")


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel)."""
    if not a or not b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        m = masks.get(ch, 0)
        u = v & m
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def indel(a: str, b: str) -> int:
    return len(a) + len(b) - 2 * lcs_length(a, b)


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 100.0 * (1.0 - indel(a, b) / total)


def process(s: str) -> str:
    return _NOT_ALNUM.sub(" ", s if s.isascii() else s.translate(_LATIN1_HIGH)).lower().strip()


def token_set_ratio(a: str | None, b: str | None) -> int:
    ta = set(process(a or "").split())
    tb = set(process(b or "").split())
    if not ta or not tb:
        return 0
    inter = ta & tb
    da, db = ta - tb, tb - ta
    if inter and (not da or not db):
        return 100
    s = " ".join(sorted(inter))
    ja = " ".join(sorted(da))
    jb = " ".join(sorted(db))
    n = len(s)
    g = 1 if n else 0
    best = 100.0 * (1.0 - indel(ja, jb) / ((n + g + len(ja)) + (n + g + len(jb))))
    if n:
        best = max(best,
                   100.0 * (1.0 - (g + len(ja)) / (2 * n + g + len(ja))),
                   100.0 * (1.0 - (g + len(jb)) / (2 * n + g + len(jb))))
    return int(round(best))


def _partial_one_way(short: str, long: str) -> float:
    m = len(short)
    best = 0.0
    # Windows cut off at the start of the longer string.
    for k in range(1, m):
        best = max(best, ratio(short, long[:k]))
        if best == 100.0:
            return best
    # Full-length windows.
    for i in range(0, len(long) - m + 1):
        best = max(best, ratio(short, long[i:i + m]))
        if best == 100.0:
            return best
    # Windows cut off at the end.
    for k in range(1, m):
        best = max(best, ratio(short, long[len(long) - k:]))
        if best == 100.0:
            return best
    return best


def partial_ratio(a: str | None, b: str | None) -> int:
    a = a or ""
    b = b or ""
    if not a or not b:
        return 0
    if len(a) == len(b):
        return int(round(max(_partial_one_way(a, b), _partial_one_way(b, a))))
    short, long = (a, b) if len(a) < len(b) else (b, a)
    return int(round(_partial_one_way(short, long)))

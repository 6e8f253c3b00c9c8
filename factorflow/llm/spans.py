"""Spans found in a text: how they are told apart, merged and written."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable

Span = tuple[int, int, str]  # start, end (exclusive), kind; in code points


def ordered(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then in the order of `kinds`."""
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1]))


def written(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(written(spans).encode()).hexdigest()


def apart(found: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """Those of `found` that touch no span of `taken` and no earlier one of `found`."""
    held = [(s, e) for s, e, _ in taken]
    out = []
    for start, end, kind in found:
        if start < end and all(end <= s or e <= start for s, e in held):
            held.append((start, end))
            out.append((start, end, kind))
    return out


def beyond(found: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """Those of `found` with a character that no span of `taken` and no earlier one of `found` covers."""
    starts: list[int] = []  # stretches covered so far: apart from each other, in order
    ends: list[int] = []

    def cover(start: int, end: int) -> None:
        first, last = bisect_left(ends, start), bisect_right(starts, end)
        if first < last:
            start, end = min(start, starts[first]), max(end, ends[last - 1])
        starts[first:last], ends[first:last] = [start], [end]

    for start, end, _ in taken:
        cover(start, end)
    out = []
    for start, end, kind in found:
        k = bisect_right(starts, start) - 1
        if start < end and (k < 0 or ends[k] < end):
            cover(start, end)
            out.append((start, end, kind))
    return out

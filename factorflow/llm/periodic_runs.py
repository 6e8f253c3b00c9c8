"""Find stretches of text that repeat with a period, and keep one period of each.

Generated junk and broken extraction leave the same few words, or the same long
passage, many times in a row. A run is a stretch of words with smallest period p
that spans at least `LEAST_REPEATS` periods and cannot be extended.

Method, string synchronising sets. For every scale t = 1, 2, 4, ... a hash selects
positions by their context alone: position i when the smallest hash of all t-word
pieces that start at i to i + t is that of the first or the last. Equal contexts of
2t words are thus selected alike, and the next position with the same context lies
exactly one period ahead in a run whose period is t to 2t - 1. Such pairs propose
periods; the words themselves then tell how far each run reaches. Pieces that have
a period of t / 4 or less would be selected far too often. They are left out, since
the runs that they belong to are known from the smaller scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.text_batches import mix, words

LEAST_REPEATS = 4
LEAST_WORDS = 6
RUN = "struct<start:long,length:long,period:long>"

_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_FIRST_HALF = np.uint64(0x9E3779B97F4A7C15)


def _least_of_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbours, by running minima from both ends of blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, _NEVER)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _reach(text: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch around `at` in which words `period` apart are equal: start and end, in steps that double."""
    end, step = at, 64
    while end + period < len(text):
        stop = min(end + step, len(text) - period)
        unequal = text[end:stop] != text[end + period : stop + period]
        if unequal.any():
            end += int(np.argmax(unequal))
            break
        end, step = stop, 2 * step
    start, step = at, 64
    while start > 0:
        stop = max(start - step, 0)
        unequal = (text[stop:start] != text[stop + period : start + period])[::-1]
        if unequal.any():
            start -= int(np.argmax(unequal))
            break
        start, step = stop, 2 * step
    return start, end + period


def _proposals(pieces: np.ndarray, contexts: np.ndarray, scale: int, known: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that pairs of equal contexts suggest, by period, then place."""
    inside = np.zeros(len(pieces) + 1, np.int64)  # pieces with a small period
    for start, end, period in known:
        if 4 * period <= scale <= end - start:
            inside[start] += 1
            inside[end - scale + 1] -= 1
    usable = np.where(np.cumsum(inside[:-1]) > 0, _NEVER, pieces)
    least = _least_of_window(usable, scale + 1)
    first, last = usable[: len(least)], usable[scale:]
    chosen = np.flatnonzero((least != _NEVER) & ((first == least) | (last == least)))
    chosen = chosen[chosen < len(contexts)]
    chosen = chosen[np.argsort(contexts[chosen], kind="stable")]
    ahead = np.diff(chosen)
    pair = np.flatnonzero((np.diff(contexts[chosen].view(np.int64)) == 0) & (ahead >= scale) & (ahead < 2 * scale))
    places, periods = chosen[pair], ahead[pair]
    order = np.lexsort((places, periods))
    return places[order], periods[order]


def repetitions(text: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of every stretch of `LEAST_REPEATS` periods or more in an array of word hashes.

    No stretch is longer than `longest` words.
    """
    found: list[tuple[int, int, int]] = []
    pieces, scale = text, 1
    while LEAST_REPEATS * scale <= longest:
        contexts = mix(pieces[:-scale] * _FIRST_HALF + pieces[scale:])
        end, last = 0, 0
        for place, period in zip(*(x.tolist() for x in _proposals(pieces, contexts, scale, found))):
            if period == last and place < end:
                continue  # within the run just measured
            start, stop = _reach(text, place, period)
            end, last = stop - period, period
            if stop - start >= LEAST_REPEATS * period:
                found.append((start, stop, period))
        pieces, scale = contexts, 2 * scale
    return found


def _runs_of_texts(column: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
    """Each text's runs as (start, length, period), by start, then period."""
    for w in words(column):
        hashes = w.hashes()
        sizes = np.diff(w.of_text)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
        # A word of its own after each text keeps runs from crossing into the next one.
        bounds = w.of_text[1:]
        joined = np.insert(hashes, bounds, mix(np.arange(1, len(bounds) + 1, dtype=np.uint64) ^ _FIRST_HALF))
        begins = w.of_text[:-1] + np.arange(len(sizes))
        for start, end, period in repetitions(joined, int(sizes.max())):
            if end - start >= LEAST_WORDS:
                text = int(np.searchsorted(begins, start, "right")) - 1
                runs[text].append((start - int(begins[text]), end - start, period))
        for found in runs:
            yield sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> str:
    """The text's words, joined by one space, without those that only repeat a run's first period."""
    parts = (text or "").encode().split()
    if runs:
        repeats = np.zeros(len(parts) + 1, np.int64)
        for start, length, period in runs:
            repeats[start + period] += 1
            repeats[start + length] -= 1
        parts = [parts[k] for k in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
    return b" ".join(parts).decode()


def _of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        found = list(_runs_of_texts(batch.column("text")))
        kept = [_collapsed(text, runs) for text, runs in zip(batch.column("text").to_pylist(), found)]
        named = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(named, kind), pa.array(kept, pa.string())], ["id", "runs", "collapsed"])


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id_column`, runs and `collapsed` of every document.

    `runs` lists start, length and period of each run, in words counted from 0, by
    start, then period; a run has at least `LEAST_WORDS` words. `collapsed` holds the
    words that stay when every run keeps its first period only. Words are split at
    ASCII white space and compared as written. A null, empty or blank text has no run
    and collapses to nothing. Null ids and repeated rows give a result row each.
    Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_of_batches, f"id {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_column)
